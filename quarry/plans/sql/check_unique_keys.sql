-- Primary-key values occurring more than once in each warehouse table.
SELECT 'quotes' AS table_name, ticker || '|' || date AS key_value, count(*) AS occurrences
FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1
UNION ALL SELECT 'trades', CAST(transaction_id AS VARCHAR), count(*) FROM trades WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'payouts', CAST(payout_id AS VARCHAR), count(*) FROM payouts WHERE payout_id IS NOT NULL GROUP BY payout_id HAVING count(*) > 1
UNION ALL SELECT 'indicators', CAST(code AS VARCHAR) || '|' || date, count(*) FROM indicators WHERE code IS NOT NULL AND date IS NOT NULL GROUP BY code, date HAVING count(*) > 1
UNION ALL SELECT 'assets', ticker, count(*) FROM assets WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL SELECT 'portfolios', CAST(portfolio_id AS VARCHAR), count(*) FROM portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1
UNION ALL SELECT 'series', CAST(code AS VARCHAR), count(*) FROM series WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'transaction_types', CAST(transaction_type_id AS VARCHAR), count(*) FROM transaction_types WHERE transaction_type_id IS NOT NULL GROUP BY transaction_type_id HAVING count(*) > 1
