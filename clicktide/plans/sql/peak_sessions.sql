-- Per UTC hour, the sessions open in it, the most open at one moment, and the first such moment.
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_events),
s AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) <= 5000 THEN 0 ELSE 1 END AS is_start FROM c
),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM s),
o AS (SELECT min(ts_ms) AS opened, max(ts_ms) + 5000 AS closed FROM n GROUP BY user_name, sid),
h AS (SELECT opened, closed, unnest(range(opened // 3600000, (closed - 1) // 3600000 + 1)) * 3600000 AS hour FROM o),
-- The number open rises only when a session opens, so its peak is at such a moment or the full hour.
m AS (SELECT DISTINCT hour, greatest(opened, hour) AS moment FROM h),
e AS (SELECT greatest(opened, hour) AS moment, hour, 1 AS step FROM h UNION ALL SELECT closed, hour, -1 FROM h),
l AS (SELECT hour, moment, sum(sum(step)) OVER (PARTITION BY hour ORDER BY moment) AS level FROM e GROUP BY hour, moment),
k AS (SELECT l.* FROM l JOIN m USING (hour, moment)),
t AS (SELECT hour, count(*) AS sessions FROM h GROUP BY hour)
SELECT make_timestamp(hour * 1000) AS hour, sessions, max(level)::BIGINT AS peak,
       make_timestamp(arg_min(moment, (-level, moment)) * 1000) AS peak_at
FROM k JOIN t USING (hour) GROUP BY hour, sessions
