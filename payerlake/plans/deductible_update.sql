-- The member table after setting each matching subscriber's remaining deductible.
WITH remaining AS (
WITH rows AS (
    SELECT nullif(regexp_replace(nullif(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), ''), '\.0$', ''), '') AS member_id,
           nullif(regexp_replace(nullif(regexp_replace(dep_member_id, '^\s+|\s+$', '', 'g'), ''), '\.0$', ''), '') AS dep_member_id,
           nullif(regexp_replace(date_range, '^\s+|\s+$', '', 'g'), '') AS date_range,
           nullif(regexp_replace(current_amount, '^\s+|\s+$', '', 'g'), '') AS cur_txt,
           nullif(regexp_replace(maximum_amount, '^\s+|\s+$', '', 'g'), '') AS max_txt,
           file_name, line_no
    FROM accumulators
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cur_txt, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(cur_txt AS DECIMAL(18,2)) END AS current_amount,
           CASE WHEN regexp_full_match(max_txt, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(max_txt AS DECIMAL(18,2)) END AS maximum_amount,
           row_number() OVER (PARTITION BY member_id, dep_member_id
                              ORDER BY date_range ASC NULLS LAST, file_name, line_no) AS rn
    FROM rows WHERE member_id IS NOT NULL
)
SELECT member_id, dep_member_id, coalesce(dep_member_id, member_id || '01') AS subscriber_key,
       date_range, current_amount, maximum_amount,
       CAST(greatest(coalesce(maximum_amount - current_amount, maximum_amount, 0), 0) AS DECIMAL(18,2)) AS remaining_deductible,
       file_name, line_no
FROM typed WHERE rn = 1
),
winners AS (
    SELECT subscriber_key, remaining_deductible FROM (
        SELECT *, row_number() OVER (PARTITION BY subscriber_key
            ORDER BY date_range DESC NULLS LAST, file_name DESC, line_no DESC) AS wn FROM remaining)
    WHERE wn = 1
)
SELECT m.subscriber_id, m.org_id, m.additional_info,
       CASE WHEN w.subscriber_key IS NOT NULL THEN w.remaining_deductible ELSE m.deductible_value END AS deductible_value
FROM members m LEFT JOIN winners w ON regexp_replace(m.subscriber_id, '^\s+|\s+$', '', 'g') = w.subscriber_key
