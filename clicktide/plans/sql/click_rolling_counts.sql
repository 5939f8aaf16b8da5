-- Running click count per user in seq order.
SELECT seq, user_name,
       count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks_so_far
FROM (SELECT DISTINCT seq, user_name FROM click_events)
