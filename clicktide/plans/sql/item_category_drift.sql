-- Items recorded under more than one category, with each category's share of the item's records.
WITH p AS (
  SELECT item_id, category_id, count(*) AS records
  FROM (SELECT DISTINCT seq, item_id, category_id FROM user_behavior WHERE item_id IS NOT NULL AND category_id IS NOT NULL)
  GROUP BY ALL
)
SELECT item_id, category_id, records, records / sum(records) OVER (PARTITION BY item_id) AS share
FROM p QUALIFY count(*) OVER (PARTITION BY item_id) > 1
