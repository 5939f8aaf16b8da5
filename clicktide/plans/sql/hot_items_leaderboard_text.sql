-- One text leaderboard per window of the CSV hot items.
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
),
c AS (
  SELECT item_id, start_ms, count(*) AS view_count
  FROM (SELECT item_id, (ms // 300000 - i) * 300000 AS start_ms FROM good, range(0, 12) r(i) WHERE behavior = 'pv')
  GROUP BY item_id, start_ms
),
r AS (
  SELECT start_ms + 3600000 AS end_ms,
         row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, item_id) AS rank,
         item_id, view_count
  FROM c QUALIFY rank <= 5
)
SELECT make_timestamp(end_ms * 1000) AS window_end,
       repeat('=', 25) || chr(10) || 'time: '
       || strftime(make_timestamp(end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
       || CASE WHEN end_ms % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST(end_ms % 1000 AS VARCHAR), 3, '0'), '0') END
       || chr(10)
       || string_agg('No. ' || rank || ' : ItemId: ' || item_id || ' Count: ' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 25) || chr(10) AS report
FROM r GROUP BY end_ms
