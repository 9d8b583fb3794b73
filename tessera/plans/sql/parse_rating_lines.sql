-- Every ratings line keyed by the text before its first tab.
SELECT source_file, line_no, split_part(regexp_replace(value, '\r$', ''), chr(9), 1) AS user_id
FROM rating_lines
