-- Location decisions per address line of the directory drop (partner urn:partner:northwind).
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
firsts AS (
    SELECT * FROM (SELECT *, lower(serv_addr_line_1) AS address_key,
                          row_number() OVER (PARTITION BY lower(serv_addr_line_1) ORDER BY file_name, line_no) AS rn
                   FROM feed)
    WHERE rn = 1
),
keys AS (
    SELECT lower(regexp_replace(address_line, '^\s+|\s+$', '', 'g')) AS key, entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged
    FROM directory_entries WHERE resource_type = 'Location' AND address_line IS NOT NULL
),
summary AS (
    SELECT key, count(*) AS match_count, count(*) FILTER (WHERE tagged) AS tagged_count,
           min(entry_id) AS lowest_entry, min(entry_id) FILTER (WHERE tagged) AS lowest_tagged
    FROM keys GROUP BY key
),
decided AS (
    SELECT f.*, coalesce(s.match_count, 0) AS match_count, coalesce(s.tagged_count, 0) AS tagged_count,
           CASE WHEN coalesce(s.match_count, 0) = 0 THEN 'create' WHEN coalesce(s.tagged_count, 0) = 0 THEN 'tag'
                WHEN s.tagged_count = 1 THEN 'keep' ELSE 'duplicate' END AS action,
           CASE WHEN coalesce(s.match_count, 0) = 0 THEN NULL WHEN coalesce(s.tagged_count, 0) = 0 THEN s.lowest_entry
                ELSE s.lowest_tagged END AS target_entry_id
    FROM firsts f LEFT JOIN summary s ON f.address_key = s.key
)
SELECT address_key, file_name, line_no, action, target_entry_id, match_count, tagged_count,
       serv_addr_line_1 AS address_line, serv_city AS city, serv_state AS state, serv_zip_cd AS postal_code,
       area_code || '-' || phone_number AS phone, 'active' AS status
FROM decided
