-- Rating rows joined to users rows on the text key.
SELECT r.user_id, r.item_id, r.rating, r.rated_at, u.occupation
FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id
