-- Arrival notices per click and one timer notice per user and arrival time plus 10 seconds.
WITH c AS (SELECT DISTINCT seq, user_name, arrival_ms FROM click_events)
SELECT user_name, 'arrival' AS kind, make_timestamp(arrival_ms * 1000) AS at,
       user_name || ' Data Processing Time: ' || strftime(make_timestamp((arrival_ms) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (arrival_ms) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((arrival_ms) % 1000 AS VARCHAR), 3, '0'), '0') END AS line
FROM c
UNION ALL
SELECT user_name, 'timer' AS kind, make_timestamp(fire_ms * 1000) AS at,
       user_name || 'Triggered: ' || strftime(make_timestamp((fire_ms) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (fire_ms) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((fire_ms) % 1000 AS VARCHAR), 3, '0'), '0') END AS line
FROM (SELECT DISTINCT user_name, arrival_ms + 10000 AS fire_ms FROM c)
