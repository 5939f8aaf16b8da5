-- 'white' three times, 'blue' twice, every other value dropped.
SELECT value FROM (
  SELECT value, unnest(range(CASE WHEN value = 'white' THEN 3 WHEN value = 'blue' THEN 2 ELSE 0 END)) AS i
  FROM color_tags)
