-- Top 2 urls by clicks per 20-second window sliding by 5 seconds, ties by url.
WITH c AS (
  SELECT url, start_ms, count(*) AS view_count
  FROM (SELECT url, (ts_ms // 5000 - i) * 5000 AS start_ms
        FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c, range(0, 4) r(i) WHERE url IS NOT NULL)
  GROUP BY url, start_ms
)
SELECT make_timestamp((start_ms + 20000) * 1000) AS window_end,
       row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, url) AS rank,
       url, view_count
FROM c QUALIFY rank <= 2
