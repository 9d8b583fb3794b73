-- Ratings lines per user key.
SELECT split_part(regexp_replace(value, '\r$', ''), chr(9), 1) AS user_id, count(*) AS n_ratings
FROM rating_lines GROUP BY 1
