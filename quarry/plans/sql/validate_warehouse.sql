-- Violations per table and check: repeated keys, orphan references and broken row rules.
WITH uniq AS (
  SELECT 'quotes' AS table_name, 'ticker|date' AS check_name, coalesce(sum(n), 0) AS violations
  FROM (SELECT count(*) AS n FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1)
  UNION ALL SELECT 'trades', 'transaction_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM trades WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
  UNION ALL SELECT 'payouts', 'payout_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM payouts WHERE payout_id IS NOT NULL GROUP BY payout_id HAVING count(*) > 1)
  UNION ALL SELECT 'indicators', 'code|date', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM indicators WHERE code IS NOT NULL AND date IS NOT NULL GROUP BY code, date HAVING count(*) > 1)
  UNION ALL SELECT 'assets', 'ticker', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM assets WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)
  UNION ALL SELECT 'portfolios', 'portfolio_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1)
  UNION ALL SELECT 'series', 'code', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM series WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
  UNION ALL SELECT 'transaction_types', 'transaction_type_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM transaction_types WHERE transaction_type_id IS NOT NULL GROUP BY transaction_type_id HAVING count(*) > 1)
), fk AS (
  SELECT 'quotes' AS table_name, 'quotes.ticker -> assets.ticker' AS check_name,
    count(*) FILTER (WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL)) AS violations FROM quotes
  UNION ALL SELECT 'trades', 'trades.ticker -> assets.ticker',
    count(*) FILTER (WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL)) FROM trades
  UNION ALL SELECT 'payouts', 'payouts.ticker -> assets.ticker',
    count(*) FILTER (WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL)) FROM payouts
  UNION ALL SELECT 'trades', 'trades.portfolio_id -> portfolios.portfolio_id',
    count(*) FILTER (WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios WHERE portfolio_id IS NOT NULL)) FROM trades
  UNION ALL SELECT 'payouts', 'payouts.portfolio_id -> portfolios.portfolio_id',
    count(*) FILTER (WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios WHERE portfolio_id IS NOT NULL)) FROM payouts
  UNION ALL SELECT 'trades', 'trades.transaction_type_id -> transaction_types.transaction_type_id',
    count(*) FILTER (WHERE transaction_type_id IS NOT NULL AND transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types WHERE transaction_type_id IS NOT NULL)) FROM trades
  UNION ALL SELECT 'indicators', 'indicators.code -> series.code',
    count(*) FILTER (WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM series WHERE code IS NOT NULL)) FROM indicators
), rules AS (
  SELECT 'quotes' AS table_name, 'close not null' AS check_name, count(*) FILTER (WHERE close IS NULL) AS violations FROM quotes
  UNION ALL SELECT 'quotes', 'high >= low', count(*) FILTER (WHERE NOT coalesce(high >= low, true)) FROM quotes
  UNION ALL SELECT 'trades', 'quantity > 0', count(*) FILTER (WHERE NOT coalesce(quantity > 0, true)) FROM trades
  UNION ALL SELECT 'trades', 'unit_price >= 0', count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, true)) FROM trades
  UNION ALL SELECT 'trades', 'fees >= 0', count(*) FILTER (WHERE NOT coalesce(fees >= 0, true)) FROM trades
  UNION ALL SELECT 'trades', 'fees not null', count(*) FILTER (WHERE fees IS NULL) FROM trades
  UNION ALL SELECT 'payouts', 'payment_date >= ex_date',
    count(*) FILTER (WHERE NOT coalesce(TRY_CAST(payment_date AS DATE) >= TRY_CAST(ex_date AS DATE), true)) FROM payouts
  UNION ALL SELECT 'transaction_types', 'direction in (-1, 0, 1)', count(*) FILTER (WHERE NOT coalesce(direction IN (-1, 0, 1), true)) FROM transaction_types
)
SELECT table_name, 'unique' AS check_type, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM uniq
UNION ALL SELECT table_name, 'foreign', check_name, CAST(violations AS BIGINT), violations = 0 FROM fk
UNION ALL SELECT table_name, 'rule', check_name, CAST(violations AS BIGINT), violations = 0 FROM rules
