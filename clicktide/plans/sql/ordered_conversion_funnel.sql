-- Users per day and category whose first view, first cart and first purchase of an item came in that order.
WITH s AS (
  SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts_ms, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day
  FROM user_behavior WHERE item_id IS NOT NULL AND category_id IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, category_id, user_id, item_id ORDER BY ts_ms, seq) AS n FROM s
),
f AS (
  SELECT day, category_id, user_id, item_id, min(n) FILTER (WHERE behavior = 'pv') AS pv,
         min(n) FILTER (WHERE behavior = 'cart') AS cart, min(n) FILTER (WHERE behavior = 'buy') AS buy
  FROM r GROUP BY ALL
)
SELECT day, category_id, count(DISTINCT user_id) FILTER (WHERE pv IS NOT NULL) AS viewed,
       count(DISTINCT user_id) FILTER (WHERE pv < cart) AS carted,
       count(DISTINCT user_id) FILTER (WHERE pv < cart AND cart < buy) AS bought
FROM f GROUP BY day, category_id HAVING count(pv) > 0
