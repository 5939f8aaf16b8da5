-- One text leaderboard per window of the top 2 urls.
WITH c AS (
  SELECT url, start_ms, count(*) AS view_count
  FROM (SELECT url, (ts_ms // 5000 - i) * 5000 AS start_ms
        FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c, range(0, 4) r(i) WHERE url IS NOT NULL)
  GROUP BY url, start_ms
),
r AS (
  SELECT start_ms + 20000 AS end_ms,
         row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, url) AS rank,
         url, view_count
  FROM c QUALIFY rank <= 2
)
SELECT make_timestamp(end_ms * 1000) AS window_end,
       repeat('=', 25) || chr(10) || 'Window End time: ' || strftime(make_timestamp((end_ms) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (end_ms) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((end_ms) % 1000 AS VARCHAR), 3, '0'), '0') END || chr(10)
       || string_agg('No. ' || rank || ' Url: ' || url || ' ViewCount: ' || view_count || ' ' || chr(10), '' ORDER BY rank)
       || repeat('=', 25) || chr(10) AS report
FROM r GROUP BY end_ms
