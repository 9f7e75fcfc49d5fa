-- Sorted distinct countries and sectors of the catalog.
WITH v AS (
  SELECT DISTINCT 'country' AS facet, country AS value FROM assets WHERE country IS NOT NULL
  UNION SELECT DISTINCT 'sector', sector FROM assets WHERE sector IS NOT NULL
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM v
