-- Open positions valued at the latest close, in the asset currency and in reais.
WITH pos AS (
  SELECT t.portfolio_id, t.ticker, sum(t.quantity * tt.direction) AS quantity,
    sum(t.quantity * t.unit_price * tt.direction + coalesce(t.fees, 0)) AS net_cost
  FROM trades t
  JOIN transaction_types tt ON tt.transaction_type_id = t.transaction_type_id
  JOIN portfolios p ON p.portfolio_id = t.portfolio_id
  GROUP BY t.portfolio_id, t.ticker
  HAVING sum(t.quantity * tt.direction) <> 0
), latest AS (
  SELECT ticker,
    arg_max(close, (TRY_CAST(date AS DATE), loaded_at)) FILTER (WHERE close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL) AS close
  FROM quotes WHERE ticker IS NOT NULL GROUP BY ticker
), dim AS (
  SELECT ticker, arg_min_null(currency, (CASE catalog WHEN 'default' THEN 0 WHEN 'b3' THEN 1 WHEN 'sp500' THEN 2 ELSE 3 END, catalog_position)) AS currency
  FROM assets WHERE ticker IS NOT NULL GROUP BY ticker
), fx AS (
  SELECT arg_max(value, (TRY_CAST(date AS DATE), loaded_at)) AS fx
  FROM indicators WHERE code = 1 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
)
SELECT p.portfolio_id, p.ticker, p.quantity, p.net_cost, l.close, d.currency,
  p.quantity * l.close AS market_value, p.quantity * l.close - p.net_cost AS unrealized,
  CASE WHEN d.currency = 'USD' AND fx.fx IS NOT NULL AND fx.fx <> 0 THEN p.quantity * l.close * fx.fx
       ELSE p.quantity * l.close END AS market_value_brl
FROM pos p LEFT JOIN latest l ON l.ticker = p.ticker LEFT JOIN dim d ON d.ticker = p.ticker CROSS JOIN fx
