-- Allow-list codes for which no rate file publishes an item.
SELECT DISTINCT nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS code,
       nullif(regexp_replace(code_type, '^\s+|\s+$', '', 'g'), '') AS code_type
FROM billing_codes
WHERE nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
  AND nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') NOT IN (
      SELECT nullif(regexp_replace(billing_code, '^\s+|\s+$', '', 'g'), '') FROM rate_items
      WHERE nullif(regexp_replace(billing_code, '^\s+|\s+$', '', 'g'), '') IS NOT NULL)
