-- Page views per item in 1-hour windows sliding by 5 minutes; one count per seq.
WITH pv AS (
  SELECT DISTINCT seq, item_id, ts_ms
  FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL
)
SELECT item_id,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       count(*) AS view_count
FROM (SELECT item_id, (ts_ms // 300000 - i) * 300000 AS start_ms FROM pv, range(0, 12) r(i))
GROUP BY item_id, start_ms
