-- The fifty portfolios with the lowest ids, with the table's counts.
SELECT *, (SELECT count(*) FROM portfolios) AS row_count, 6 AS column_count
FROM portfolios ORDER BY portfolio_id LIMIT 50
