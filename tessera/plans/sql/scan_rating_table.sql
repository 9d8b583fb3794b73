-- The ratings table as stored.
SELECT user_id, item_id, rating, rated_at, loaded_at FROM rating_rows
