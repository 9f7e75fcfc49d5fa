-- Distinct count and the ten most frequent values of sheet and category.
WITH v AS (
  SELECT 'sheet' AS column_name, sheet AS value FROM expenses WHERE sheet IS NOT NULL
  UNION ALL SELECT 'category', category FROM expenses WHERE category IS NOT NULL
), c AS (SELECT column_name, value, count(*) AS cnt FROM v GROUP BY 1, 2)
SELECT column_name, count(*) AS distinct_count,
  list(struct_pack(value := value, count := cnt) ORDER BY cnt DESC, value)[1:10] AS top_values
FROM c GROUP BY column_name
