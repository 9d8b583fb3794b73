-- Requests and high ones by the UTC month of applied_at, the sixth field, and by segment, the fourth.
WITH l AS (
  SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS v,
         row_number() OVER (ORDER BY source_file, line_no) AS pos
  FROM request_lines),
f AS (SELECT source_file, line_no, string_split(v, chr(9)) AS p FROM l WHERE pos > 1 AND v <> ''),
a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2], ' ') AS BIGINT) END AS amount
  FROM f)
SELECT CASE WHEN regexp_full_match(p[6], '[0-9]{1,10}') THEN strftime(make_timestamp(CAST(p[6] AS BIGINT) * 1000000), '%Y-%m') END AS month,
       p[4] AS segment, count(*) AS n_requests, count(*) FILTER (amount >= 500) AS n_high
FROM a GROUP BY 1, 2
