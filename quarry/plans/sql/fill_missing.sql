-- Fillers of the numeric columns that have missing values: median of installments, mean of account_id.
SELECT * FROM (
  SELECT 'installments' AS column_name, 'median' AS strategy, quantile_cont(installments, 0.5) AS filler,
         count(*) - count(installments) AS filled FROM expenses
  UNION ALL
  SELECT 'account_id', 'mean', avg(account_id), count(*) - count(account_id) FROM expenses
) WHERE filled > 0
