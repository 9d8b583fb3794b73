-- Request lines, minus the first line of the first file and blank lines, split on every tab.
WITH l AS (
  SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS v,
         row_number() OVER (ORDER BY source_file, line_no) AS pos
  FROM request_lines),
f AS (SELECT source_file, line_no, string_split(v, chr(9)) AS p FROM l WHERE pos > 1 AND v <> '')
SELECT source_file, line_no, p[1] AS id, p[2] AS amount, p[3] AS term_months, p[4] AS segment,
       p[5] AS channel, p[6] AS applied_at, p[7] AS note
FROM f
