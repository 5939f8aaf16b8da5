-- Running number of 'buy' records per user in seq order.
SELECT seq, user_id,
       sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (
         PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS buys_so_far
FROM (SELECT DISTINCT seq, user_id, behavior FROM user_behavior)
