-- Allowed rates naming provider-reference ids that their file never defines.
WITH codes AS (
    SELECT DISTINCT nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS code FROM billing_codes
),
rates AS (
    SELECT file_name, item_index, billing_code,
           unnest(negotiated_rates) AS rate,
           generate_subscripts(negotiated_rates, 1) - 1 AS rate_index
    FROM rate_items
    WHERE nullif(regexp_replace(billing_code, '^\s+|\s+$', '', 'g'), '') IN (SELECT code FROM codes)
),
refs AS (
    SELECT file_name, item_index, rate_index, billing_code,
           unnest(rate.provider_references) AS ref_id,
           generate_subscripts(rate.provider_references, 1) AS ref_pos
    FROM rates
),
unknown AS (
    SELECT r.* FROM refs r
    WHERE NOT EXISTS (SELECT 1 FROM provider_refs p
                      WHERE p.file_name = r.file_name AND p.provider_group_id = r.ref_id)
),
firsts AS (
    SELECT file_name, item_index, rate_index, billing_code, ref_id, min(ref_pos) AS first_pos
    FROM unknown GROUP BY ALL
)
SELECT file_name, item_index, CAST(rate_index AS INTEGER) AS rate_index, billing_code,
       list(ref_id ORDER BY first_pos) AS unknown_ids,
       'unknown_provider_reference' AS reason
FROM firsts GROUP BY file_name, item_index, rate_index, billing_code
