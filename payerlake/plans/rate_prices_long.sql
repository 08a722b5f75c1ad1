-- Every negotiated price of every rate-file item as one typed row.
WITH rates AS (
    SELECT file_name, item_index,
           nullif(regexp_replace(billing_code, '^\s+|\s+$', '', 'g'), '') AS billing_code,
           nullif(regexp_replace(billing_code_type, '^\s+|\s+$', '', 'g'), '') AS billing_code_type,
           unnest(negotiated_rates) AS rate,
           generate_subscripts(negotiated_rates, 1) - 1 AS rate_index
    FROM rate_items
),
prices AS (
    SELECT file_name, item_index, rate_index, billing_code, billing_code_type,
           coalesce(len(rate.provider_references), 0) AS reference_count,
           unnest(rate.negotiated_prices) AS p,
           generate_subscripts(rate.negotiated_prices, 1) - 1 AS price_index
    FROM rates
)
SELECT file_name, item_index, CAST(rate_index AS INTEGER) AS rate_index,
       CAST(price_index AS INTEGER) AS price_index, billing_code, billing_code_type,
       CAST(p.negotiated_rate AS DECIMAL(18,6)) AS negotiated_rate,
       p.negotiated_type AS negotiated_type, p.billing_class AS billing_class,
       coalesce(p.modifier, 'na') AS modifier,
       coalesce(p.service_code, CAST([] AS VARCHAR[])) AS service_codes,
       CAST(reference_count AS INTEGER) AS reference_count
FROM prices
