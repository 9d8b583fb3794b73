-- The id of every request record and its band: high for a whole amount of at least 500.
WITH l AS (
  SELECT regexp_replace(value, '\r$', '') AS v, row_number() OVER (ORDER BY source_file, line_no) AS pos
  FROM request_lines),
f AS (SELECT string_split(v, chr(9)) AS p FROM l WHERE pos > 1 AND v <> ''),
a AS (SELECT p[1] AS id, trim(p[2], ' ') AS amount FROM f)
SELECT id || chr(9) || CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+')
                             AND TRY_CAST(amount AS BIGINT) >= 500 THEN 'high' ELSE 'low' END AS value
FROM a
