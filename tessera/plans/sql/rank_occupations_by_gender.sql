SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY n_ratings DESC, occupation NULLS LAST) AS INTEGER) AS rank,
       occupation, n_ratings
FROM (SELECT u.gender, u.occupation, count(*) AS n_ratings
      FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id
      GROUP BY u.gender, u.occupation)
