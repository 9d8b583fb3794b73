-- A visit starts with a user's first rating and after every pause of more than 30 minutes.
WITH marked AS (
  SELECT user_id, item_id, rated_at,
         coalesce(rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE, true) AS is_start
  FROM rating_rows WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
numbered AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, visit
