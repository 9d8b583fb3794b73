-- Occupations of the table ranking sharing an NFC, space-trimmed, lower-cased spelling with another.
WITH g AS (
  SELECT u.occupation, count(*) AS n_ratings
  FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id
  WHERE u.occupation IS NOT NULL GROUP BY 1),
k AS (SELECT lower(trim(nfc_normalize(occupation), ' ')) AS occupation_key, occupation, n_ratings FROM g),
w AS (
  SELECT *, count(*) OVER (PARTITION BY occupation_key) AS n_spellings,
         sum(n_ratings) OVER (PARTITION BY occupation_key) AS key_ratings
  FROM k)
SELECT occupation_key, occupation, n_ratings, n_spellings, CAST(key_ratings AS BIGINT) AS key_ratings
FROM w WHERE n_spellings > 1
