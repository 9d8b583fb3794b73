-- The text and table rankings side by side, matched by exact occupation text.
WITH u AS (
  SELECT parts[1] AS user_id, parts[4] AS occupation FROM (
    SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
    FROM user_lines) WHERE len(parts) >= 4),
r AS (SELECT split_part(regexp_replace(value, '\r$', ''), chr(9), 1) AS user_id FROM rating_lines),
files AS (SELECT u.occupation, count(*) AS n FROM r JOIN u ON r.user_id = u.user_id GROUP BY 1),
tabs AS (SELECT u.occupation, count(*) AS n FROM rating_rows r JOIN user_rows u ON r.user_id = u.user_id GROUP BY 1)
SELECT coalesce(f.occupation, t.occupation) AS occupation, f.n AS n_from_files, t.n AS n_from_tables,
       coalesce(f.n = t.n, false) AS same
FROM files f FULL OUTER JOIN tabs t ON f.occupation IS NOT DISTINCT FROM t.occupation
