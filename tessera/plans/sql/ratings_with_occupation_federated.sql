-- Rating rows joined to well-formed users lines on the text key.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4)
SELECT r.user_id, r.item_id, r.rating, r.rated_at, u.occupation
FROM rating_rows r JOIN u ON r.user_id = u.user_id
