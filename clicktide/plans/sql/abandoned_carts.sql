-- Items carted after the user's last purchase of them, or never bought.
WITH s AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts_ms FROM user_behavior
  WHERE behavior IN ('cart', 'buy') AND item_id IS NOT NULL
)
SELECT user_id, item_id, count(*) AS times_carted,
       make_timestamp(min(ts_ms) * 1000) AS first_carted, make_timestamp(max(ts_ms) * 1000) AS last_carted
FROM s c
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM s b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
    AND (b.ts_ms > c.ts_ms OR (b.ts_ms = c.ts_ms AND b.seq > c.seq)))
GROUP BY user_id, item_id
