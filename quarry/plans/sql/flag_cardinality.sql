-- Probable keys and almost constant columns of portfolios and trades.
WITH v AS (
  SELECT 'portfolios' AS table_name, 'portfolio_id' AS column_name, CAST(portfolio_id AS VARCHAR) AS x FROM portfolios
  UNION ALL SELECT 'portfolios', 'name', name FROM portfolios
  UNION ALL SELECT 'portfolios', 'description', description FROM portfolios
  UNION ALL SELECT 'portfolios', 'target_allocation', target_allocation FROM portfolios
  UNION ALL SELECT 'portfolios', 'currency_id', CAST(currency_id AS VARCHAR) FROM portfolios
  UNION ALL SELECT 'portfolios', 'created_at', strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') FROM portfolios
  UNION ALL SELECT 'trades', 'transaction_id', CAST(transaction_id AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'ticker', ticker FROM trades
  UNION ALL SELECT 'trades', 'date', date FROM trades
  UNION ALL SELECT 'trades', 'institution_id', CAST(institution_id AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'portfolio_id', CAST(portfolio_id AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'transaction_type_id', CAST(transaction_type_id AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'quantity', CAST(quantity AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'unit_price', CAST(unit_price AS VARCHAR) FROM trades
  UNION ALL SELECT 'trades', 'fees', CAST(fees AS VARCHAR) FROM trades
), a AS (SELECT table_name, column_name, count(x) AS count, count(DISTINCT x) AS "distinct" FROM v GROUP BY 1, 2)
SELECT table_name, column_name, count, "distinct",
  count >= 2 AND "distinct" / count >= 0.95 AS probable_key,
  count >= 2 AND ("distinct" <= 1 OR "distinct" / count <= 0.05) AS almost_constant
FROM a
