-- Running count per word occurrence: 1..n for a word seen n times.
SELECT word, unnest(range(1, count + 1)) AS count1 FROM (SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) GROUP BY word)
