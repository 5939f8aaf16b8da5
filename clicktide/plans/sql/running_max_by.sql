-- Running leader per user: greatest event time so far, earliest seq on ties.
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events),
l AS (
  SELECT seq, user_name,
         max({'t': ts_ms, 'n': -seq, 's': seq}) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lead
  FROM c
)
SELECT l.seq, l.user_name, lead.s AS max_seq, c.url AS max_url, make_timestamp(lead.t * 1000) AS max_ts
FROM l JOIN c ON c.seq = lead.s
