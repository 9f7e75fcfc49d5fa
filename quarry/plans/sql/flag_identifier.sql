-- Identifier columns among the numeric columns of trades and expenses.
WITH v AS (
  SELECT 'trades' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS DOUBLE) AS x, true AS integral FROM trades
  UNION ALL SELECT 'trades', 'institution_id', institution_id, true FROM trades
  UNION ALL SELECT 'trades', 'portfolio_id', portfolio_id, true FROM trades
  UNION ALL SELECT 'trades', 'transaction_type_id', transaction_type_id, true FROM trades
  UNION ALL SELECT 'trades', 'quantity', quantity, false FROM trades
  UNION ALL SELECT 'trades', 'unit_price', unit_price, false FROM trades
  UNION ALL SELECT 'trades', 'fees', fees, false FROM trades
  UNION ALL SELECT 'expenses', 'account_id', account_id, true FROM expenses
  UNION ALL SELECT 'expenses', 'installments', installments, true FROM expenses
  UNION ALL SELECT 'expenses', 'is_fixed', is_fixed, true FROM expenses
), a AS (
  SELECT table_name, column_name, any_value(integral) AS integral, count(x) AS n, count(DISTINCT x) AS d,
    bool_and(x = floor(x)) AS whole, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY 1, 2
)
SELECT table_name, column_name,
  coalesce(n > 0 AND whole AND (lower(column_name) = 'id' OR suffix(lower(column_name), '_id')
    OR (integral AND n >= 2 AND d = n AND n / (hi - lo + 1) >= 0.9)), false) AS identifier
FROM a
