-- Users with more than 3 records on a UTC day; one count per seq.
SELECT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS visit_count
FROM (SELECT DISTINCT seq, user_id, ts_ms FROM user_behavior)
GROUP BY ALL HAVING count(*) > 3
