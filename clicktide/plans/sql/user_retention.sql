-- Users of each first-seen day with a record on each day since.
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM user_behavior),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
z AS (SELECT cohort_day, count(*) AS size FROM c GROUP BY cohort_day)
SELECT cohort_day, date_diff('day', cohort_day, day) AS days_since, count(*) AS users,
       count(*) / any_value(size) AS share
FROM d JOIN c USING (user_id) JOIN z USING (cohort_day) GROUP BY cohort_day, day
