-- Tokens of every line split at single spaces, with their 0-based position.
WITH t AS (SELECT file_name, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines)
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t
