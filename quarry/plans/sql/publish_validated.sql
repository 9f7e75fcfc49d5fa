-- The publish report: rows and rows breaking the contract per table; nothing is published on a breach.
WITH r AS (
  SELECT 'quotes' AS table_name, count(*) AS rows,
    count(*) FILTER (WHERE TRY_CAST(date AS DATE) IS NULL OR close IS NULL) AS violations FROM quotes
  UNION ALL SELECT 'indicators', count(*), count(*) FILTER (WHERE TRY_CAST(date AS DATE) IS NULL OR value IS NULL) FROM indicators
  UNION ALL SELECT 'assets', count(*), 0 FROM assets
)
SELECT table_name, rows, violations, (SELECT sum(violations) FROM r) = 0 AS published FROM r
