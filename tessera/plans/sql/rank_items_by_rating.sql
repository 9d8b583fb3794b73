-- Each user's latest rating of an item counts once; ten ratings of the overall mean are added to each item.
WITH latest AS (
  SELECT user_id, item_id, rating FROM rating_rows WHERE user_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1),
items AS (SELECT item_id, count(*) AS n_users, sum(rating) / count(*) AS mean_rating FROM latest GROUP BY item_id)
SELECT item_id, n_users, mean_rating, (n_users * mean_rating + 10 * (SELECT sum(rating) / count(*) FROM latest)) / (n_users + 10) AS score
FROM items
