-- Panel rows of tickers with an asset row in Brasil or EUA and sector Financeiro or Financials.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM panel
WHERE ticker IN (SELECT ticker FROM assets WHERE country IN ('Brasil', 'EUA') AND sector IN ('Financeiro', 'Financials'))
