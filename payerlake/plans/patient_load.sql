-- One Patient row per distinct patient-feed line (tenant 'default').
WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn FROM patient_feed) WHERE rn = 1
),
c AS (
    SELECT file_name, line_no,

           nullif(regexp_replace(patient_id, '^\s+|\s+$', '', 'g'), '') AS patient_id,
           nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
           nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
           nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
           nullif(regexp_replace(phone_number, '^\s+|\s+$', '', 'g'), '') AS phone_number,
           nullif(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '') AS dob,
           nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS gender,
           nullif(regexp_replace(address, '^\s+|\s+$', '', 'g'), '') AS address,
           nullif(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '') AS zipcode
    FROM lines
)
SELECT file_name, line_no,
       sha256(concat_ws('|', 'default', 'Patient', file_name, CAST(line_no AS VARCHAR))) AS resource_id,
       nullif(regexp_replace(patient_id, '\.0$', ''), '') AS source_id,
       last_name AS family, first_name AS given, email, phone_number AS phone,
       CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS birth_date,
       CASE WHEN gender = 'Male' THEN 'male' WHEN gender = 'Female' THEN 'female' END AS gender,
       address AS address_line, zipcode AS postal_code
FROM c
