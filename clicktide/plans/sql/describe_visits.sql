-- '{user} visited {url}' per click.
SELECT seq, user_name || ' visited ' || coalesce(url, 'null') AS text FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c
