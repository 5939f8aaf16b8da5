-- Records per user per 1-hour tumbling window; one count per seq.
SELECT user_id,
       make_timestamp(ts_ms // 3600000 * 3600000 * 1000) AS window_start,
       make_timestamp((ts_ms // 3600000 * 3600000 + 3600000) * 1000) AS window_end,
       count(*) AS records
FROM (SELECT DISTINCT seq, user_id, ts_ms FROM user_behavior)
GROUP BY user_id, ts_ms // 3600000
