-- Latest closes restated in reais with the single latest USD/BRL rate (code 1).
WITH latest AS (
  SELECT ticker, arg_max(close, (TRY_CAST(date AS DATE), loaded_at)) AS close
  FROM quotes WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY ticker
), dim AS (
  SELECT ticker, arg_min_null(currency, (CASE catalog WHEN 'default' THEN 0 WHEN 'b3' THEN 1 WHEN 'sp500' THEN 2 ELSE 3 END, catalog_position)) AS currency
  FROM assets WHERE ticker IS NOT NULL GROUP BY ticker
), fx AS (
  SELECT arg_max(value, (TRY_CAST(date AS DATE), loaded_at)) AS fx
  FROM indicators WHERE code = 1 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
)
SELECT l.ticker, d.currency, l.close, fx.fx,
  CASE WHEN d.currency = 'USD' AND fx.fx IS NOT NULL AND fx.fx <> 0 THEN l.close * fx.fx ELSE l.close END AS price
FROM latest l LEFT JOIN dim d ON d.ticker = l.ticker CROSS JOIN fx
