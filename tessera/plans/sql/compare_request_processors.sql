-- Requests with a whole amount from 500 to 999.
WITH l AS (
  SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS v,
         row_number() OVER (ORDER BY source_file, line_no) AS pos
  FROM request_lines),
f AS (SELECT source_file, line_no, string_split(v, chr(9)) AS p FROM l WHERE pos > 1 AND v <> ''),
a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2], ' ') AS BIGINT) END AS amount
  FROM f)
SELECT source_file, line_no, p[1] || chr(9) || 'high' AS old_value, p[1] || chr(9) || 'low' AS new_value
FROM a WHERE amount >= 500 AND amount < 1000
