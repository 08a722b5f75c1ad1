-- Per NPI and billing code: prices reaching it, their range and contributing files.
WITH rates AS (
    SELECT file_name, item_index,
           nullif(regexp_replace(billing_code, '^\s+|\s+$', '', 'g'), '') AS billing_code,
           unnest(negotiated_rates) AS rate,
           generate_subscripts(negotiated_rates, 1) - 1 AS rate_index
    FROM rate_items
),
prices AS (
    SELECT file_name, item_index, rate_index, billing_code,
           unnest(rate.negotiated_prices) AS p,
           generate_subscripts(rate.negotiated_prices, 1) - 1 AS price_index
    FROM rates
),
winners AS (
    SELECT file_name, provider_group_id, arg_max(provider_groups, ref_index) AS groups
    FROM provider_refs GROUP BY file_name, provider_group_id
),
refs AS (
    SELECT file_name, item_index, rate_index, unnest(rate.provider_references) AS ref_id FROM rates
),
groups AS (
    SELECT r.file_name, r.item_index, r.rate_index, unnest(w.groups) AS g
    FROM refs r JOIN winners w ON w.file_name = r.file_name AND w.provider_group_id = r.ref_id
),
npis AS (
    SELECT DISTINCT file_name, item_index, rate_index, npi FROM (
        SELECT file_name, item_index, rate_index,
               nullif(regexp_replace(unnest(g.npi), '^\s+|\s+$', '', 'g'), '') AS npi
        FROM groups) WHERE npi IS NOT NULL
)
SELECT n.npi, p.billing_code,
       count(*) AS price_count,
       min(p.p.negotiated_rate) AS min_rate, max(p.p.negotiated_rate) AS max_rate,
       count(DISTINCT p.file_name) AS file_count
FROM npis n JOIN prices p USING (file_name, item_index, rate_index)
GROUP BY n.npi, p.billing_code
