-- The b3 and sp500 catalogs in priority order, cut to 500 rows.
WITH r AS (
  SELECT *, CASE catalog WHEN 'b3' THEN 0 ELSE 1 END AS prio FROM assets WHERE catalog IN ('b3', 'sp500')
)
SELECT row_number() OVER (ORDER BY prio, catalog_position, ticker) AS "order", catalog, catalog_position, ticker, name, sector
FROM r ORDER BY prio, catalog_position, ticker LIMIT 500
