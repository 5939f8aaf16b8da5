-- Visit sentences for every click and click lines for the probe user under both spellings.
SELECT 'mapped' AS label, seq, user_name || ' visited ' || coalesce(url, 'null') AS text FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c
UNION ALL
SELECT CASE user_name WHEN 'svc_probe' THEN 'first' ELSE 'second' END AS label, seq,
       'Event ' || user_name || ' url = ' || coalesce(url, 'null') || ' timestamp= ' || ts_ms AS text
FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c WHERE user_name IN ('svc_probe', 'SVC_PROBE')
