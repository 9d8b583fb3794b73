-- Ranks all occupations again for every user left out; the null user stands for the full ranking.
WITH pairs AS (
  SELECT r.user_id, u.occupation, count(*) AS n
  FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id GROUP BY ALL),
total AS (SELECT occupation, sum(n) AS n FROM pairs GROUP BY occupation),
tried AS (SELECT DISTINCT user_id FROM pairs UNION ALL SELECT NULL),
ranks AS (
  SELECT t.user_id, o.occupation, o.n,
         row_number() OVER (PARTITION BY t.user_id ORDER BY o.n - coalesce(p.n, 0) DESC, o.occupation NULLS LAST) AS rank
  FROM tried t CROSS JOIN total o
  LEFT JOIN pairs p ON p.user_id = t.user_id AND p.occupation IS NOT DISTINCT FROM o.occupation)
SELECT occupation, CAST(max(n) AS BIGINT) AS n_ratings, CAST(max(rank) FILTER (user_id IS NULL) AS INTEGER) AS rank,
       CAST(min(rank) AS INTEGER) AS best_rank, CAST(max(rank) AS INTEGER) AS worst_rank
FROM ranks GROUP BY occupation
