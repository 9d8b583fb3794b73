-- Per delivery, the keys whose latest record differs from the one visible before it.
WITH l AS (
  SELECT load_no, source_file, line_no, regexp_replace(value, '\r$', '') AS v FROM client_lines),
f AS (
  SELECT *, string_split(regexp_replace(v, '\t+$', ''), chr(9)) AS parts
  FROM l WHERE NOT starts_with(v, 'CodigoCliente')),
p AS (
  SELECT *, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS HUGEINT) END AS id
  FROM f),
rec AS (
  SELECT load_no, source_file, line_no, CAST(id AS INTEGER) AS client_id, parts[2] AS residence,
         parts[3] AS operation_code
  FROM p WHERE len(parts) >= 3 AND id BETWEEN -2147483648 AND 2147483647),
per_load AS (
  SELECT load_no, printf('%08X', CAST(client_id AS BIGINT) & 4294967295) AS row_key_hex,
         arg_max((client_id, residence, operation_code), (source_file, line_no)) AS r
  FROM rec GROUP BY 1, 2),
cmp AS (
  SELECT *, lag(r) OVER (PARTITION BY row_key_hex ORDER BY load_no) AS prev FROM per_load)
SELECT load_no, row_key_hex, r[1] AS client_id, r[2] AS residence, r[3] AS operation_code,
       prev IS NULL AS is_new
FROM cmp WHERE prev IS NULL OR prev IS DISTINCT FROM r
