-- Organisation decisions per normalised name of the directory drop (partner urn:partner:northwind).
WITH named AS (
    SELECT file_name, line_no, replace(replace(replace(nullif(regexp_replace(serv_name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ') AS name FROM directory_feed
),
firsts AS (
    SELECT * FROM (SELECT *, lower(name) AS name_key,
                          row_number() OVER (PARTITION BY lower(name) ORDER BY file_name, line_no) AS rn FROM named)
    WHERE rn = 1
),
keys AS (
    SELECT lower(replace(replace(replace(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ')) AS key, entry_id, len(list_filter(identifiers, lambda x: x.use = 'secondary' AND x.system = 'urn:partner:northwind')) > 0 AS tagged
    FROM directory_entries WHERE resource_type = 'Organization' AND nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
summary AS (
    SELECT key, count(*) AS match_count, count(*) FILTER (WHERE tagged) AS tagged_count,
           min(entry_id) AS lowest_entry, min(entry_id) FILTER (WHERE tagged) AS lowest_tagged
    FROM keys GROUP BY key
),
decided AS (
    SELECT f.*, coalesce(s.match_count, 0) AS match_count, coalesce(s.tagged_count, 0) AS tagged_count,
           CASE WHEN coalesce(s.match_count, 0) = 0 THEN 'create' WHEN coalesce(s.tagged_count, 0) = 0 THEN 'tag'
                WHEN s.tagged_count = 1 THEN 'keep' ELSE 'duplicate' END AS action,
           CASE WHEN coalesce(s.match_count, 0) = 0 THEN NULL WHEN coalesce(s.tagged_count, 0) = 0 THEN s.lowest_entry
                ELSE s.lowest_tagged END AS target_entry_id
    FROM firsts f LEFT JOIN summary s ON f.name_key = s.key
)
SELECT name_key, name, file_name, line_no, action, target_entry_id, match_count, tagged_count, true AS active
FROM decided
