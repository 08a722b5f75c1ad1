-- Directory drop rows through the default mapping spec.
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
        nullif(regexp_replace(prov_npi, '^\s+|\s+$', '', 'g'), '') AS prov_npi
    FROM directory_feed
)
SELECT file_name, line_no, prov_npi AS identifier_value, prov_last_name AS name_family,
       prov_first_name AS name_given, prov_title AS name_prefix,
       prov_first_name || ' ' || prov_last_name AS name_text, serv_name AS organization_name,
       serv_addr_line_1 AS address_line, serv_city AS address_city, serv_state AS address_state,
       serv_zip_cd AS address_postalcode, area_code || ' ' || phone_number AS telecom_value,
       coalesce(desco, prov_title) AS specialty, 'urn:id:us-npi' AS identifier_system, 'phone' AS telecom_system
FROM feed
