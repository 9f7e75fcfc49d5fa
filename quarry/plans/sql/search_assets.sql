-- Panel rows of tickers whose ticker or any catalog sector contains 'fin', ignoring case.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM panel
WHERE contains(lower(ticker), 'fin')
   OR ticker IN (SELECT ticker FROM assets WHERE contains(lower(sector), 'fin'))
