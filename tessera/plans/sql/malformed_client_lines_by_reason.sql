-- Malformed client lines per delivery and reason: blank, too few fields, bad id, id out of range.
WITH l AS (
  SELECT load_no, regexp_replace(value, '\r$', '') AS v FROM client_lines),
f AS (
  SELECT *, string_split(regexp_replace(v, '\t+$', ''), chr(9)) AS parts
  FROM l WHERE NOT starts_with(v, 'CodigoCliente')),
p AS (
  SELECT *, regexp_full_match(parts[1], '[+-]?[0-9]+') AS digits,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS HUGEINT) END AS id
  FROM f),
r AS (
  SELECT load_no,
         CASE WHEN v = '' THEN 'blank'
              WHEN len(parts) < 3 THEN 'too_few_fields'
              WHEN NOT digits THEN 'bad_id'
              WHEN NOT coalesce(id BETWEEN -2147483648 AND 2147483647, false) THEN 'id_out_of_range'
         END AS reason
  FROM p)
SELECT load_no, reason, count(*) AS n_lines FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
