-- Non-header client lines with fewer than three fields or an id outside signed 32-bit range.
WITH l AS (
  SELECT load_no, source_file, line_no, regexp_replace(value, '\r$', '') AS v FROM client_lines),
f AS (
  SELECT *, string_split(regexp_replace(v, '\t+$', ''), chr(9)) AS parts
  FROM l WHERE NOT starts_with(v, 'CodigoCliente')),
p AS (
  SELECT *, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS HUGEINT) END AS id
  FROM f)
SELECT load_no, source_file, line_no, v AS value FROM p
WHERE NOT (len(parts) >= 3 AND coalesce(id BETWEEN -2147483648 AND 2147483647, false))
