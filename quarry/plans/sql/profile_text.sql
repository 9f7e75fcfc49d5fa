-- Distinct count and mean length in characters of free-text columns.
SELECT 'expenses' AS table_name, 'description' AS column_name, count(DISTINCT description) AS distinct_count,
  avg(length(description)) AS mean_length FROM expenses
UNION ALL SELECT 'expenses', 'workbook', count(DISTINCT workbook), avg(length(workbook)) FROM expenses
UNION ALL SELECT 'portfolios', 'description', count(DISTINCT description), avg(length(description)) FROM portfolios
