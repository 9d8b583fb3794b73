-- Well-formed users lines: split on '|', trailing empty fields dropped, at least four fields.
WITH f AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\|+$', ''), '|') AS parts
  FROM user_lines)
SELECT source_file, line_no, parts[1] AS user_id, parts[4] AS occupation
FROM f WHERE len(parts) >= 4
