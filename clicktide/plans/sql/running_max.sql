-- Running latest event time per user, with the url of the user's first click.
SELECT seq, user_name,
       make_timestamp(max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000) AS max_ts,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_url
FROM (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events)
