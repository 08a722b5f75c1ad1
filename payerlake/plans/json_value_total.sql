-- Sum of the top-level JSON numbers in events.props objects.
WITH objs AS (
    SELECT props::JSON AS j FROM events
    WHERE props IS NOT NULL AND json_valid(props) AND json_type(props::JSON) = 'OBJECT'
),
vals AS (
    SELECT unnest(json_keys(j)) AS k, j FROM objs
),
typed AS (
    SELECT json_type(j, '$."' || k || '"') AS t, json_extract(j, '$."' || k || '"') AS v FROM vals
)
SELECT coalesce((SELECT sum(CAST(v AS DOUBLE)) FROM typed WHERE t IN ('UBIGINT', 'BIGINT', 'DOUBLE')), 0.0) AS total,
       (SELECT count(*) FROM objs) AS object_count,
       (SELECT count(*) FROM typed WHERE t IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS value_count
