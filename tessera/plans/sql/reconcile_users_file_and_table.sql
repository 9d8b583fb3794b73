-- User records counted on both sides; those with equal counts are left out.
WITH f AS (
  SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts FROM user_lines),
both_sides AS (
  SELECT nullif(parts[1], '') AS user_id, nullif(parts[2], '') AS age, nullif(parts[3], '') AS gender,
         nullif(parts[4], '') AS occupation, nullif(parts[5], '') AS zip_code, 1 AS in_file, 0 AS in_table
  FROM f WHERE len(parts) >= 4
  UNION ALL
  SELECT nullif(user_id, ''), CAST(age AS VARCHAR), nullif(gender, ''), nullif(occupation, ''), nullif(zip_code, ''), 0, 1
  FROM user_rows)
SELECT user_id, age, gender, occupation, zip_code,
       CAST(sum(in_file) AS BIGINT) AS n_in_file, CAST(sum(in_table) AS BIGINT) AS n_in_table
FROM both_sides GROUP BY ALL HAVING sum(in_file) <> sum(in_table)
