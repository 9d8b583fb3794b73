-- The '(occupation,n)' lines of the text ranking report with their positions.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4),
r AS (SELECT split_part(regexp_replace(value, '\r$', ''), chr(9), 1) AS user_id FROM rating_lines),
g AS (SELECT u.occupation, count(*) AS n_ratings FROM r JOIN u ON r.user_id = u.user_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, occupation) AS INTEGER) AS position,
       '(' || occupation || ',' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM g
