-- Rating rows per occupation of the matching users rows, NULL occupation one group, in ranking order.
SELECT u.occupation, count(*) AS n_ratings
FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id
GROUP BY u.occupation
ORDER BY n_ratings DESC, occupation NULLS LAST
