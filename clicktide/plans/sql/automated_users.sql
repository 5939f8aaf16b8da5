-- Users of either log without a pause of over 4 hours on a UTC day.
WITH r AS (
  SELECT DISTINCT 'behavior' AS log, seq, user_id AS user_key, ts_ms FROM user_behavior
  UNION ALL SELECT DISTINCT 'clicks', seq, user_name, ts_ms FROM click_events
),
d AS (SELECT *, ts_ms // 86400000 AS d FROM r),
p AS (
  SELECT *, ts_ms - coalesce(lag(ts_ms) OVER (PARTITION BY log, user_key, d ORDER BY ts_ms), d * 86400000) AS pause FROM d
)
SELECT log, user_key, DATE '1970-01-01' + d::INTEGER AS day, count(*) AS records,
       greatest(max(pause), (d + 1) * 86400000 - max(ts_ms)) AS longest_pause_ms
FROM p GROUP BY log, user_key, d HAVING longest_pause_ms <= 14400000
