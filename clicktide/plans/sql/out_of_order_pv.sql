-- Page views whose time is below the greatest time of earlier page views.
WITH pv AS (SELECT DISTINCT seq, ts_ms FROM user_behavior WHERE behavior = 'pv'),
p AS (SELECT ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM pv)
SELECT count(*) AS page_views,
       count(*) FILTER (WHERE progress > ts_ms) AS out_of_order,
       coalesce(max(progress - ts_ms) FILTER (WHERE progress > ts_ms), 0)::BIGINT AS max_behind_ms
FROM p
