-- Running word counts above 1 as an insert-only changelog.
SELECT true AS is_add, word, unnest(range(2, count + 1)) AS count1 FROM (SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) GROUP BY word)
