-- Ratings lines joined to well-formed users lines on the byte-equal key.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4),
r AS (
  SELECT source_file, line_no, split_part(regexp_replace(value, '\r$', ''), chr(9), 1) AS user_id
  FROM rating_lines)
SELECT r.source_file, r.line_no, r.user_id, u.occupation FROM r JOIN u ON r.user_id = u.user_id
