-- Lines behind their file's greatest event time so far, per file and hour of that time.
WITH t AS (
  SELECT file_name, line_no, TRY_CAST(string_split(line, ',')[5] AS BIGINT) AS s
  FROM behavior_csv WHERE regexp_matches(line, '^[^,]*,[^,]*,[^,]*,[^,]*,-?[0-9]+(,|$)')
),
c AS (
  SELECT *, max(s) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS clock
  FROM t WHERE s BETWEEN -62135596800 AND 253402300799
)
SELECT file_name, make_timestamp((clock // 3600) * 3600000000) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE clock - s BETWEEN 60 AND 3599) AS minutes_late,
       count(*) FILTER (WHERE clock - s >= 3600) AS hours_late,
       minutes_late / count(*) AS minutes_share, hours_late / count(*) AS hours_share, max(clock - s) AS max_behind_s
FROM c GROUP BY file_name, clock // 3600
