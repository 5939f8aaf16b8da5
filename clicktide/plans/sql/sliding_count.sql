-- Clicks per user per 60-second window sliding by 2 seconds.
SELECT user_name,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 60000) * 1000) AS window_end,
       count(*) AS clicks
FROM (SELECT user_name, (ts_ms // 2000 - i) * 2000 AS start_ms FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c, range(0, 30) r(i))
GROUP BY user_name, start_ms
