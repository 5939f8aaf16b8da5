-- Top 5 items by page views per 1-hour window sliding by 5 minutes, ties by item_id.
WITH pv AS (
  SELECT DISTINCT seq, item_id, ts_ms
  FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL
),
c AS (
  SELECT item_id, start_ms, count(*) AS view_count
  FROM (SELECT item_id, (ts_ms // 300000 - i) * 300000 AS start_ms FROM pv, range(0, 12) r(i))
  GROUP BY item_id, start_ms
)
SELECT make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, item_id) AS rank,
       item_id,
       view_count
FROM c
QUALIFY rank <= 5
