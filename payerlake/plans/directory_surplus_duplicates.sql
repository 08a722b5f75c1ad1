-- Partner-tagged matches beyond the lowest, per drop key with several (partner urn:partner:northwind).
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
prac AS (
    SELECT DISTINCT nullif(regexp_replace(i.value, '^\s+|\s+$', '', 'g'), '') AS key, entry_id, tagged FROM (
        SELECT entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged, unnest(identifiers) AS i
        FROM directory_entries WHERE resource_type = 'Practitioner')
    WHERE i.system = 'urn:id:us-npi' AND nullif(regexp_replace(i.value, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
org AS (
    SELECT lower(replace(replace(replace(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ')) AS key, entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged
    FROM directory_entries WHERE resource_type = 'Organization' AND nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
loc AS (
    SELECT lower(regexp_replace(address_line, '^\s+|\s+$', '', 'g')) AS key, entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged
    FROM directory_entries WHERE resource_type = 'Location' AND address_line IS NOT NULL
),
tagged_matches AS (
    SELECT 'Practitioner' AS resource_type, key, entry_id, 'report' AS action FROM prac
    WHERE tagged AND key IN (SELECT prov_npi FROM feed)
    UNION ALL
    SELECT 'Organization', key, entry_id, 'report' FROM org
    WHERE tagged AND key IN (SELECT lower(replace(replace(replace(nullif(regexp_replace(serv_name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ')) FROM directory_feed)
    UNION ALL
    SELECT 'Location', key, entry_id, 'delete' FROM loc
    WHERE tagged AND key IN (SELECT lower(serv_addr_line_1) FROM feed)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource_type, key ORDER BY entry_id) AS rn FROM tagged_matches
)
SELECT entry_id, resource_type, key AS match_key, action FROM ranked WHERE rn > 1
