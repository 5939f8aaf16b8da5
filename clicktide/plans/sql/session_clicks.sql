-- Clicks per user session; a gap of more than 5 seconds starts a new session.
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_events),
s AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) <= 5000 THEN 0 ELSE 1 END AS is_start
  FROM c
),
n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT user_name, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end, count(*) AS clicks
FROM n GROUP BY user_name, sid
