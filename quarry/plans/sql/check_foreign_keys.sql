-- Non-null references without a parent row, per relation and value.
SELECT 'quotes.ticker -> assets.ticker' AS relation, ticker AS orphan_value, count(*) AS rows
FROM quotes WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL SELECT 'trades.ticker -> assets.ticker', ticker, count(*)
FROM trades WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL SELECT 'payouts.ticker -> assets.ticker', ticker, count(*)
FROM payouts WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL SELECT 'trades.portfolio_id -> portfolios.portfolio_id', CAST(portfolio_id AS VARCHAR), count(*)
FROM trades WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios WHERE portfolio_id IS NOT NULL) GROUP BY portfolio_id
UNION ALL SELECT 'payouts.portfolio_id -> portfolios.portfolio_id', CAST(portfolio_id AS VARCHAR), count(*)
FROM payouts WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios WHERE portfolio_id IS NOT NULL) GROUP BY portfolio_id
UNION ALL SELECT 'trades.transaction_type_id -> transaction_types.transaction_type_id', CAST(transaction_type_id AS VARCHAR), count(*)
FROM trades WHERE transaction_type_id IS NOT NULL AND transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types WHERE transaction_type_id IS NOT NULL) GROUP BY transaction_type_id
UNION ALL SELECT 'indicators.code -> series.code', CAST(code AS VARCHAR), count(*)
FROM indicators WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM series WHERE code IS NOT NULL) GROUP BY code
