-- Clicks per user.
SELECT user_name, count(*) AS clicks FROM (SELECT DISTINCT seq, user_name FROM click_events) GROUP BY user_name
