-- Stored coverages updated after 2024-11-01 00:00:00 UTC.
SELECT resource_id, last_updated, status FROM coverage_resources
WHERE resource_type = 'Coverage' AND last_updated > TIMESTAMPTZ '2024-11-01 00:00:00+00'
