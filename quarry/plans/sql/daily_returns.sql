-- Daily simple and excess returns over the paired days, each ticker's first day left out.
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
),
w AS (
  SELECT p.ticker, p.date, p.price, b.rate,
    lag(p.date) OVER (PARTITION BY p.ticker ORDER BY p.date) AS previous_date,
    lag(p.price) OVER (PARTITION BY p.ticker ORDER BY p.date) AS prev
  FROM panel p JOIN bench b ON p.date = b.date
)
SELECT ticker, date, previous_date, price, rate,
  price / NULLIF(prev, 0) - 1 AS daily_return,
  (price / NULLIF(prev, 0) - 1) - rate AS daily_excess
FROM w WHERE previous_date IS NOT NULL
