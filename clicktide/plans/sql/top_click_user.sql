-- The user with most clicks; ties to the user whose last click came first.
SELECT user_name, count(*) AS clicks
FROM (SELECT DISTINCT seq, user_name FROM click_events)
GROUP BY user_name ORDER BY count(*) DESC, max(seq) LIMIT 1
