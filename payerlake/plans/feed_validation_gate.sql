-- Route of each patient-feed file by its rule report.
WITH report AS (
WITH c AS (
    SELECT file_name, nullif(regexp_replace(patient_id, '^\s+|\s+$', '', 'g'), '') AS patient_id, nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
           nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name, nullif(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '') AS dob
    FROM patient_feed
),
counts AS (
    SELECT file_name, count(*) AS n,
           count(*) FILTER (WHERE patient_id IS NULL) AS n_patient_id,
           count(*) FILTER (WHERE first_name IS NULL) AS n_first_name,
           count(*) FILTER (WHERE last_name IS NULL) AS n_last_name,
           count(*) FILTER (WHERE dob IS NULL) AS n_dob
    FROM c GROUP BY file_name
),
dups AS (
    SELECT file_name, sum(k) AS repeated FROM (
        SELECT file_name, patient_id, count(*) AS k FROM c WHERE patient_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
    GROUP BY file_name
),
rules AS (
    SELECT file_name, 'patient_id' AS column_name, 'not_null' AS expectation, n, n_patient_id AS bad FROM counts
    UNION ALL SELECT file_name, 'first_name', 'not_null', n, n_first_name FROM counts
    UNION ALL SELECT file_name, 'last_name', 'not_null', n, n_last_name FROM counts
    UNION ALL SELECT file_name, 'dob', 'not_null', n, n_dob FROM counts
    UNION ALL SELECT c.file_name, 'patient_id', 'unique', c.n, coalesce(d.repeated, 0)
              FROM counts c LEFT JOIN dups d USING (file_name)
)
SELECT file_name, column_name, expectation, bad = 0 AS success, n AS element_count,
       CAST(bad AS BIGINT) AS unexpected_count, 100.0 * bad / n AS unexpected_percent
FROM rules
)
SELECT file_name, count(*) FILTER (WHERE NOT success) = 0 AS passed,
       count(*) FILTER (WHERE NOT success) AS failed_rules,
       CASE WHEN count(*) FILTER (WHERE NOT success) = 0 THEN 'success' ELSE 'failure' END AS route
FROM report GROUP BY file_name
