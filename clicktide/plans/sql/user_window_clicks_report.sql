-- Clicks per user per 10-second window with the time of the last click to arrive.
WITH g AS (
  SELECT user_name, ts_ms // 10000 * 10000 AS start_ms, count(*) AS clicks, arg_max(ts_ms, seq) AS last_ms
  FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c GROUP BY user_name, ts_ms // 10000
)
SELECT user_name,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 10000) * 1000) AS window_end,
       clicks,
       make_timestamp(last_ms * 1000) AS last_ts,
       'User: ' || user_name || ', EndTime: ' || strftime(make_timestamp((last_ms) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (last_ms) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((last_ms) % 1000 AS VARCHAR), 3, '0'), '0') END || ', Total Click Count: ' || clicks AS line
FROM g
