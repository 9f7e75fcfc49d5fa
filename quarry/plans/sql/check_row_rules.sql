-- Rows breaking each NOT NULL and CHECK rule; an unknown CHECK passes.
SELECT 'quotes' AS table_name, 'close not null' AS rule_name, count(*) FILTER (WHERE close IS NULL) AS violations FROM quotes
UNION ALL SELECT 'quotes', 'high >= low', count(*) FILTER (WHERE NOT coalesce(high >= low, true)) FROM quotes
UNION ALL SELECT 'trades', 'quantity > 0', count(*) FILTER (WHERE NOT coalesce(quantity > 0, true)) FROM trades
UNION ALL SELECT 'trades', 'unit_price >= 0', count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, true)) FROM trades
UNION ALL SELECT 'trades', 'fees >= 0', count(*) FILTER (WHERE NOT coalesce(fees >= 0, true)) FROM trades
UNION ALL SELECT 'trades', 'fees not null', count(*) FILTER (WHERE fees IS NULL) FROM trades
UNION ALL SELECT 'payouts', 'payment_date >= ex_date',
  count(*) FILTER (WHERE NOT coalesce(TRY_CAST(payment_date AS DATE) >= TRY_CAST(ex_date AS DATE), true)) FROM payouts
UNION ALL SELECT 'transaction_types', 'direction in (-1, 0, 1)',
  count(*) FILTER (WHERE NOT coalesce(direction IN (-1, 0, 1), true)) FROM transaction_types
