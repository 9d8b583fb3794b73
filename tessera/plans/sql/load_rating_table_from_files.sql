-- Well-formed ratings lines as typed rows.
WITH f AS (
  SELECT source_file, line_no, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS parts FROM rating_lines)
SELECT source_file, line_no, parts[1] AS user_id, TRY_CAST(parts[2] AS BIGINT) AS item_id,
       TRY_CAST(parts[3] AS INTEGER) AS rating, to_timestamp(TRY_CAST(parts[4] AS BIGINT)) AS rated_at
FROM f
WHERE len(parts) >= 4 AND regexp_full_match(parts[2], '[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[3], '[1-5]?') AND regexp_full_match(parts[4], '[0-9]{1,10}')
