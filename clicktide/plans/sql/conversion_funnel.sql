-- Distinct users per UTC day who viewed, carted, bought, and who did both steps of each pair.
WITH u AS (
  SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, user_id,
         bool_or(behavior = 'pv') AS pv, bool_or(behavior = 'cart') AS cart, bool_or(behavior = 'buy') AS buy
  FROM (SELECT DISTINCT seq, user_id, behavior, ts_ms FROM user_behavior)
  GROUP BY ALL
)
SELECT day,
       count(*) FILTER (WHERE pv) AS viewers,
       count(*) FILTER (WHERE cart) AS carters,
       count(*) FILTER (WHERE buy) AS buyers,
       count(*) FILTER (WHERE pv AND cart) AS viewers_who_carted,
       count(*) FILTER (WHERE cart AND buy) AS carters_who_bought
FROM u GROUP BY day
