-- On every 2nd click of a user, the last 5 clicks of that user.
WITH c AS (SELECT DISTINCT seq, user_name FROM click_events),
k AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM c)
SELECT a.user_name, a.seq, a.k, least(a.k, 5) AS window_clicks, b.seq AS first_seq
FROM k a JOIN k b ON a.user_name = b.user_name AND b.k = greatest(a.k - 4, 1)
WHERE a.k % 2 = 0
