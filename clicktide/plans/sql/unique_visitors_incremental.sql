-- Distinct users per 10-second tumbling window with a text line.
WITH g AS (
  SELECT ts_ms // 10000 * 10000 AS start_ms, count(DISTINCT user_name) AS unique_visitors
  FROM click_events GROUP BY ts_ms // 10000
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 10000) * 1000) AS window_end,
       unique_visitors,
       'Window: ' || strftime(make_timestamp((start_ms) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (start_ms) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((start_ms) % 1000 AS VARCHAR), 3, '0'), '0') END || '-----' || strftime(make_timestamp((start_ms + 10000) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN (start_ms + 10000) % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST((start_ms + 10000) % 1000 AS VARCHAR), 3, '0'), '0') END || ' Unique View: ' || unique_visitors AS line
FROM g
