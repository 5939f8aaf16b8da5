-- Every click as a text line with its UTC arrival hour bucket.
SELECT strftime(make_timestamp(arrival_ms * 1000), '%Y-%m-%d--%H') AS bucket,
       'Event ' || user_name || ' url = ' || coalesce(url, 'null') || ' timestamp= ' || ts_ms AS line
FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events)
