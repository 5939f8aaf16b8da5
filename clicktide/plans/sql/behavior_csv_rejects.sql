-- Bad behaviour CSV lines with the reason they were rejected.
WITH parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM behavior_csv
)
SELECT file_name, line_no, line,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM parsed
WHERE NOT (len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)
