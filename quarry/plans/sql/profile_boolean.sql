-- True and false counts of the paid words and the 0/1 is_fixed column.
SELECT 'paid' AS column_name,
  count(*) FILTER (WHERE lower(trim(paid)) IN ('true', 'yes', 'y', 'sim', 's', 'verdadeiro', '1')) AS true_count,
  count(*) FILTER (WHERE lower(trim(paid)) IN ('false', 'no', 'n', 'nao', 'não', 'falso', '0')) AS false_count
FROM expenses
UNION ALL
SELECT 'is_fixed', count(*) FILTER (WHERE is_fixed = 1), count(*) FILTER (WHERE is_fixed = 0) FROM expenses
