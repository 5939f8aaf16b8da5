-- All clicks per 20-second window sliding by 5 seconds.
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 20000) * 1000) AS window_end,
       count(*) AS clicks
FROM (SELECT (ts_ms // 5000 - i) * 5000 AS start_ms FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c, range(0, 4) r(i))
GROUP BY start_ms
