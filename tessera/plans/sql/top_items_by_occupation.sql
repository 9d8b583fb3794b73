-- Every pair of a rating and a users row counts; ten items per occupation.
WITH n AS (
  SELECT u.occupation, r.item_id, count(*) AS n_ratings
  FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id
  GROUP BY u.occupation, r.item_id)
SELECT occupation, CAST(row_number() OVER (PARTITION BY occupation ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank,
       item_id, n_ratings
FROM n QUALIFY rank <= 10
