-- Distinct users per 10-minute tumbling window, every behaviour.
SELECT make_timestamp(ts_ms // 600000 * 600000 * 1000) AS window_start,
       make_timestamp((ts_ms // 600000 * 600000 + 600000) * 1000) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM user_behavior GROUP BY ts_ms // 600000
