-- (word, 1) per token.
SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END) AS word, CAST(1 AS BIGINT) AS one FROM text_lines
