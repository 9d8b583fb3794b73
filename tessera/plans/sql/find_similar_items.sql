-- Counts the common raters of all item pairs; two at least make a pair related.
WITH rated AS (SELECT DISTINCT user_id, item_id FROM rating_rows WHERE user_id IS NOT NULL),
items AS (SELECT item_id, count(*) AS n FROM rated GROUP BY item_id),
common AS (
  SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) > 1),
scored AS (
  SELECT c.*, n_common / (x.n + y.n - n_common + 10) AS similarity
  FROM common c JOIN items x ON x.item_id = c.item_id JOIN items y ON y.item_id = c.similar_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, n_common, similarity
FROM scored QUALIFY rank <= 10
