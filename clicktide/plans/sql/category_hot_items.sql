-- Top 3 items by page views per category and UTC day, ties by item_id.
WITH pv AS (
  SELECT DISTINCT seq, category_id, item_id, ts_ms FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL
),
c AS (
  SELECT category_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, item_id, count(*) AS view_count
  FROM pv GROUP BY ALL
)
SELECT category_id, day,
       row_number() OVER (PARTITION BY category_id, day ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
