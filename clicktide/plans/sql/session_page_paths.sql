-- Distinct url sections per user session, in the order of their first click.
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events),
s AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 5000 THEN 0 ELSE 1 END AS is_start
  FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
),
n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid,
         string_split_regex(regexp_replace(url, '^/', ''), '[/?#]')[1] AS section
  FROM s
),
f AS (
  SELECT user_name, sid, section, min(ts_ms) AS first, min(struct_pack(t := ts_ms, q := seq)) AS place,
         max(ts_ms) AS last, count(*) AS k
  FROM n GROUP BY user_name, sid, section
)
SELECT user_name, make_timestamp(min(first) * 1000) AS session_start, make_timestamp((max(last) + 5000) * 1000) AS session_end,
       sum(k)::BIGINT AS clicks, coalesce(list(section ORDER BY place) FILTER (WHERE section IS NOT NULL), []) AS path
FROM f GROUP BY user_name, sid
