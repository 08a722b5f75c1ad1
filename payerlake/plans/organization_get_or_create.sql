-- Each organisation named in the drop with its lowest existing entry, or marked to be created.
WITH names AS (
    SELECT DISTINCT lower(replace(replace(replace(nullif(regexp_replace(serv_name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ')) AS name_key FROM directory_feed
    WHERE nullif(regexp_replace(serv_name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
existing AS (
    SELECT lower(replace(replace(replace(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), '&', 'and'), '+', 'plus'), ',', ' ')) AS key, min(entry_id) AS entry_id
    FROM directory_entries WHERE resource_type = 'Organization' AND nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
)
SELECT n.name_key, e.entry_id, e.entry_id IS NULL AS created
FROM names n LEFT JOIN existing e ON n.name_key = e.key
