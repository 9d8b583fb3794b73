-- The '[occupation,n]' lines of the table ranking report with their positions; NULL prints as null.
WITH g AS (
  SELECT u.occupation, count(*) AS n_ratings
  FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, occupation NULLS LAST) AS INTEGER) AS position,
       '[' || coalesce(occupation, 'null') || ',' || CAST(n_ratings AS VARCHAR) || ']' AS value
FROM g
