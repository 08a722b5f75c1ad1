-- New phones for the first tagged location at each drop address (partner urn:partner:northwind).
WITH feed AS (
    SELECT file_name, line_no,
        nullif(regexp_replace(prov_name, '^\s+|\s+$', '', 'g'), '') AS prov_name,
        nullif(regexp_replace(prov_last_name, '^\s+|\s+$', '', 'g'), '') AS prov_last_name,
        nullif(regexp_replace(prov_first_name, '^\s+|\s+$', '', 'g'), '') AS prov_first_name,
        nullif(regexp_replace(prov_mid_init, '^\s+|\s+$', '', 'g'), '') AS prov_mid_init,
        nullif(regexp_replace(prov_title, '^\s+|\s+$', '', 'g'), '') AS prov_title,
        nullif(regexp_replace(serv_name, '^\s+|\s+$', '', 'g'), '') AS serv_name,
        nullif(regexp_replace(serv_addr_line_1, '^\s+|\s+$', '', 'g'), '') AS serv_addr_line_1,
        nullif(regexp_replace(serv_city, '^\s+|\s+$', '', 'g'), '') AS serv_city,
        nullif(regexp_replace(serv_state, '^\s+|\s+$', '', 'g'), '') AS serv_state,
        nullif(regexp_replace(serv_zip_cd, '^\s+|\s+$', '', 'g'), '') AS serv_zip_cd,
        nullif(regexp_replace(area_code, '^\s+|\s+$', '', 'g'), '') AS area_code,
        nullif(regexp_replace(phone_number, '^\s+|\s+$', '', 'g'), '') AS phone_number,
        nullif(regexp_replace(desco, '^\s+|\s+$', '', 'g'), '') AS desco,
        nullif(regexp_replace(board_cert_fl, '^\s+|\s+$', '', 'g'), '') AS board_cert_fl,
        nullif(regexp_replace(new_patnt_in, '^\s+|\s+$', '', 'g'), '') AS new_patnt_in,
        nullif(regexp_replace(nullif(regexp_replace(prov_npi, '^\s+|\s+$', '', 'g'), ''), '\.0$', ''), '') AS prov_npi
    FROM directory_feed
),
kept AS (
    SELECT lower(serv_addr_line_1) AS address_key, area_code || '-' || phone_number AS phone,
           min(file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS pos
    FROM feed WHERE area_code || '-' || phone_number IS NOT NULL AND serv_addr_line_1 IS NOT NULL
    GROUP BY 1, 2
),
keys AS (
    SELECT lower(regexp_replace(address_line, '^\s+|\s+$', '', 'g')) AS key, entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged
    FROM directory_entries WHERE resource_type = 'Location' AND address_line IS NOT NULL
),
targets AS (
    SELECT k.key, min(k.entry_id) AS entry_id FROM keys k WHERE k.tagged GROUP BY k.key
),
new AS (
    SELECT t.entry_id, e.phones AS existing, kept.phone, kept.pos
    FROM kept JOIN targets t ON kept.address_key = t.key JOIN directory_entries e ON e.entry_id = t.entry_id
    WHERE NOT list_contains(e.phones, kept.phone)
)
SELECT entry_id, list_concat(any_value(existing), list(phone ORDER BY pos)) AS phones,
       CAST(count(*) AS INTEGER) AS added_count
FROM new GROUP BY entry_id
