-- Distinct users per 10-minute window over good CSV lines, with a label.
WITH parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM behavior_csv
),
good AS (
  SELECT file_name, line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
         make_timestamp(TRY_CAST(f[5] AS BIGINT) * 1000000) AS ts,
         TRY_CAST(f[5] AS BIGINT) * 1000 AS ms
  FROM parsed
  WHERE len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
SELECT 'Active Users Per 10 minutes' AS label,
       make_timestamp(ms // 600000 * 600000 * 1000) AS window_start,
       make_timestamp((ms // 600000 * 600000 + 600000) * 1000) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM good GROUP BY ms // 600000
