-- (url, 1) per click.
SELECT url, CAST(1 AS BIGINT) AS one FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c
