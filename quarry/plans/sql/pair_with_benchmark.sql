-- Prices paired with the same day's rate of series 11.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
),
bench AS (
  SELECT TRY_CAST(date AS DATE) AS date, arg_max(value, loaded_at) / 100.0 AS rate
  FROM indicators
  WHERE code = 11 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1
)
SELECT p.ticker, p.date, p.price, b.rate FROM panel p JOIN bench b ON p.date = b.date
