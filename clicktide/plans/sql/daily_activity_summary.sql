-- Per UTC day: records, page views, distinct users, users with more than 3 records, distinct viewed items.
WITH r AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts_ms FROM user_behavior
),
d AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM r),
u AS (SELECT day, user_id, count(*) AS n FROM d GROUP BY ALL)
SELECT d.day,
       count(*) AS records,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(DISTINCT user_id) AS active_users,
       (SELECT count(*) FROM u WHERE u.day = d.day AND u.n > 3) AS frequent_users,
       count(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS items_viewed
FROM d GROUP BY d.day
