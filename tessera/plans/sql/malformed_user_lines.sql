-- Users lines with fewer than four fields once trailing empty fields are dropped.
WITH f AS (
  SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS value,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
  FROM user_lines)
SELECT source_file, line_no, value FROM f WHERE len(parts) < 4
