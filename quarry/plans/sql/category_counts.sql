-- The twenty most frequent categories with the distinct total.
WITH c AS (SELECT category AS value, count(*) AS count FROM expenses WHERE category IS NOT NULL GROUP BY 1)
SELECT value, count, (SELECT count(*) FROM c) AS distinct_total FROM c ORDER BY count DESC, value LIMIT 20
