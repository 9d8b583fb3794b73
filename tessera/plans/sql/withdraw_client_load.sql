-- Clients whose latest record changes or goes when delivery 11 is taken out.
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
  FROM p WHERE len(parts) >= 3 AND id BETWEEN -2147483648 AND 2147483647)
SELECT printf('%08X', CAST(client_id AS BIGINT) & 4294967295) AS row_key_hex, client_id, other IS NULL AS is_removed,
       other.residence AS residence, other.operation_code AS operation_code
FROM (
  SELECT client_id, arg_max({'residence': residence, 'operation_code': operation_code}, (load_no, source_file, line_no)) AS latest,
         arg_max({'residence': residence, 'operation_code': operation_code}, (load_no, source_file, line_no))
           FILTER (load_no <> 11) AS other
  FROM rec GROUP BY client_id)
WHERE latest IS DISTINCT FROM other
