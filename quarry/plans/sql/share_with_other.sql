-- The six most traded tickers and one row for all the others.
WITH c AS (SELECT ticker AS value, count(*) AS count FROM trades WHERE ticker IS NOT NULL GROUP BY 1),
top AS (SELECT value, count FROM c ORDER BY count DESC, value LIMIT 6)
SELECT value, count, false AS is_other FROM top
UNION ALL
SELECT 'other', (SELECT sum(count) FROM c) - (SELECT sum(count) FROM top), true
WHERE (SELECT count(*) FROM c) > 6
