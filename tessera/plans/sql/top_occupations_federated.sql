-- The ten best groups of the federated ranking.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4),
g AS (SELECT u.occupation, count(*) AS n_ratings FROM rating_rows r JOIN u ON r.user_id = u.user_id GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, occupation) AS INTEGER) AS rank, occupation, n_ratings
  FROM g) WHERE rank <= 10
