-- Clicks per url per 20-second window sliding by 5 seconds; null urls not counted.
SELECT url,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 20000) * 1000) AS window_end,
       count(*) AS view_count
FROM (SELECT url, (ts_ms // 5000 - i) * 5000 AS start_ms
      FROM (SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_events) c, range(0, 4) r(i) WHERE url IS NOT NULL)
GROUP BY url, start_ms
