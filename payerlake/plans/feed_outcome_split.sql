-- Original vital-sign rows marked processed when their observation loaded.
WITH obs AS (
WITH patients AS (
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
),
known AS (SELECT DISTINCT source_id FROM patients WHERE source_id IS NOT NULL),
lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn FROM observation_feed) WHERE rn = 1
),
c AS (
    SELECT file_name, line_no,

           nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') AS status,
           nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS code,
           nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS name,
           nullif(regexp_replace(recorded_on, '^\s+|\s+$', '', 'g'), '') AS recorded_on,
           nullif(regexp_replace(recorded_by, '^\s+|\s+$', '', 'g'), '') AS recorded_by,
           nullif(regexp_replace(value, '^\s+|\s+$', '', 'g'), '') AS value,
           nullif(regexp_replace(reference_range, '^\s+|\s+$', '', 'g'), '') AS reference_range,
           nullif(regexp_replace(test_result, '^\s+|\s+$', '', 'g'), '') AS test_result,
           nullif(regexp_replace(patient_id, '^\s+|\s+$', '', 'g'), '') AS patient_id
    FROM lines
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(value, '^(-?[0-9]+(?:\.[0-9]+)?)\s*(.*)$') THEN regexp_extract(value, '^(-?[0-9]+(?:\.[0-9]+)?)\s*(.*)$', 1) END AS v_num,
           CASE WHEN regexp_matches(value, '^(-?[0-9]+(?:\.[0-9]+)?)\s*(.*)$') THEN nullif(regexp_extract(value, '^(-?[0-9]+(?:\.[0-9]+)?)\s*(.*)$', 2), '') END AS v_unit,
           regexp_matches(reference_range, '^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$') AS r_ok,
           nullif(regexp_replace(nullif(patient_id, ''), '\.0$', ''), '') AS patient_source_id
    FROM c
)
SELECT file_name, line_no, lower(status) AS status, 'vital-signs' AS category, code, name AS display,
       CASE WHEN regexp_full_match(recorded_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(recorded_on, '%m/%d/%Y') AS DATE) END AS effective_date, recorded_by AS performer,
       TRY_CAST(v_num AS DECIMAL(18,4)) AS value_number, v_unit AS value_unit,
       CASE WHEN r_ok THEN TRY_CAST(regexp_extract(reference_range, '^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$', 1) AS DECIMAL(18,4)) END AS range_low,
       CASE WHEN r_ok THEN TRY_CAST(regexp_extract(reference_range, '^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$', 3) AS DECIMAL(18,4)) END AS range_high,
       CASE WHEN r_ok THEN coalesce(nullif(regexp_extract(reference_range, '^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$', 2), ''),
                                    nullif(regexp_extract(reference_range, '^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$', 4), '')) END AS range_unit,
       test_result AS interpretation, patient_source_id,
       CASE WHEN patient_source_id IS NULL THEN 'rejected_no_patient'
            WHEN patient_source_id IN (SELECT source_id FROM known) THEN 'loaded'
            ELSE 'rejected_unknown_patient' END AS outcome
FROM parsed
)
SELECT f.file_name, f.line_no, CASE WHEN o.outcome = 'loaded' THEN 'processed' ELSE 'unprocessed' END AS outcome
FROM observation_feed f LEFT JOIN obs o ON o.file_name = f.file_name AND o.line_no = f.line_no
