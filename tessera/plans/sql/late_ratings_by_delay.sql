-- Rating rows per whole days between rated_at and loaded_at.
SELECT CAST(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 86400000000.0) AS INTEGER) AS delay_days,
       count(*) AS n_ratings
FROM rating_rows WHERE loaded_at IS NOT NULL AND rated_at IS NOT NULL
GROUP BY 1
