-- Daily prices with asset name, sector and country of the preferred catalog row.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
), dim AS (
  SELECT ticker, arg_min((name, sector, country), (CASE catalog WHEN 'default' THEN 0 WHEN 'b3' THEN 1 WHEN 'sp500' THEN 2 ELSE 3 END, catalog_position)) AS a
  FROM assets WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT p.date, p.ticker, p.price, d.a[1] AS asset_name, d.a[2] AS sector, d.a[3] AS country
FROM panel p LEFT JOIN dim d ON d.ticker = p.ticker
