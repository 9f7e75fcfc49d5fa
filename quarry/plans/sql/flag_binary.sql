-- 0/1 flags among the numeric columns of expenses and trades.
WITH v AS (
  SELECT 'expenses' AS table_name, 'account_id' AS column_name, CAST(account_id AS DOUBLE) AS x FROM expenses
  UNION ALL SELECT 'expenses', 'installments', installments FROM expenses
  UNION ALL SELECT 'expenses', 'is_fixed', is_fixed FROM expenses
  UNION ALL SELECT 'trades', 'transaction_id', transaction_id FROM trades
  UNION ALL SELECT 'trades', 'institution_id', institution_id FROM trades
  UNION ALL SELECT 'trades', 'portfolio_id', portfolio_id FROM trades
  UNION ALL SELECT 'trades', 'transaction_type_id', transaction_type_id FROM trades
  UNION ALL SELECT 'trades', 'quantity', quantity FROM trades
  UNION ALL SELECT 'trades', 'unit_price', unit_price FROM trades
  UNION ALL SELECT 'trades', 'fees', fees FROM trades
)
SELECT table_name, column_name,
  coalesce(count(x) > 0 AND bool_and(x IN (0, 1)) AND min(x) = 0 AND max(x) = 1, false) AS binary
FROM v GROUP BY 1, 2
