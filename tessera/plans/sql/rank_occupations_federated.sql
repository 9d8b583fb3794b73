-- Rating rows per occupation of the matching well-formed users lines, in ranking order.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4)
SELECT u.occupation, count(*) AS n_ratings
FROM rating_rows r JOIN u ON r.user_id = u.user_id
GROUP BY u.occupation
ORDER BY n_ratings DESC, occupation
