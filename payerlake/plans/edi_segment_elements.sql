-- Each enrolment segment line split into its elements.
SELECT file_name, line_no, e[1] AS segment_id, e AS elements, CAST(len(e) AS INTEGER) AS element_count
FROM (SELECT file_name, line_no,
             string_split(regexp_replace(regexp_replace(segment, '^\s+|\s+$', '', 'g'), '~$', ''), '*') AS e
      FROM edi_segments)
