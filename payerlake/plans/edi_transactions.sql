-- Every enrolment transaction set: closure, counts, subscriber and network.
WITH el AS (
    SELECT file_name, line_no,
           string_split(regexp_replace(regexp_replace(segment, '^\s+|\s+$', '', 'g'), '~$', ''), '*') AS e
    FROM edi_segments
),
s AS (
    SELECT *, e[1] AS sid, e[2] AS second,
           max(CASE WHEN e[1] = 'ST' THEN line_no END)
               OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS st_line_no,
           max(CASE WHEN e[1] = 'SE' THEN line_no END)
               OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS last_se
    FROM el
),
b AS (
    SELECT *, (sid <> 'SE' AND (last_se IS NULL OR last_se < st_line_no)) AS in_body
    FROM s WHERE st_line_no IS NOT NULL
),
sets AS (
    SELECT file_name, st_line_no,
           max(CASE WHEN sid = 'ST' THEN e[3] END) AS control_number,
           min(CASE WHEN sid = 'SE' THEN line_no END) AS se_line_no,
           arg_min(e[2], line_no) FILTER (WHERE sid = 'SE') AS declared_txt,
           count(*) FILTER (WHERE in_body) AS body,
           count(*) FILTER (WHERE in_body AND sid = 'NM1' AND second = 'IL') AS nm1_count,
           arg_max(e[len(e)], line_no) FILTER (WHERE in_body AND sid = 'NM1' AND second = 'IL') AS subscriber_id,
           arg_max(e[len(e)], line_no) FILTER (WHERE in_body AND sid = 'REF' AND second = 'ZZ') AS network_code
    FROM b GROUP BY file_name, st_line_no
)
SELECT file_name, st_line_no, control_number,
       se_line_no IS NOT NULL AS closed, se_line_no,
       CASE WHEN se_line_no IS NOT NULL THEN CAST(body + 1 AS INTEGER) END AS segment_count,
       CASE WHEN se_line_no IS NOT NULL AND regexp_full_match(declared_txt, '-?[0-9]+')
            THEN CAST(declared_txt AS INTEGER) END AS declared_count,
       CAST(nm1_count AS INTEGER) AS nm1_count, subscriber_id, network_code,
       CASE WHEN network_code IN ('NWA1', 'NWA2', 'NWA3', 'NWA4', 'NWA5') THEN 'alpha'
            WHEN network_code = 'BRV' THEN 'bravo'
            WHEN network_code = 'CRS' THEN 'charlie'
            WHEN network_code = 'DLT' THEN 'delta'
            WHEN network_code = 'ECO' THEN 'echo'
            ELSE 'Not Available' END AS network
FROM sets
