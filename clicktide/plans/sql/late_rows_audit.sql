-- How far each click lags behind the greatest event time of earlier clicks.
WITH c AS (SELECT DISTINCT seq, ts_ms FROM click_events),
p AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM c)
SELECT seq, greatest(coalesce(progress - ts_ms, 0), 0)::BIGINT AS behind_ms,
       greatest(coalesce(progress - ts_ms, 0), 0) > 1000 AS late
FROM p
