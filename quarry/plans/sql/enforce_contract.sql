-- Contract violations of quotes and indicators: unreadable dates and missing numbers.
SELECT 'quotes' AS table_name, 'date' AS column_name, 'must_be_date' AS rule,
  count(*) - count(TRY_CAST(date AS DATE)) AS violations FROM quotes
UNION ALL SELECT 'quotes', 'close', 'must_be_non_null_number', count(*) - count(close) FROM quotes
UNION ALL SELECT 'indicators', 'date', 'must_be_date', count(*) - count(TRY_CAST(date AS DATE)) FROM indicators
UNION ALL SELECT 'indicators', 'value', 'must_be_non_null_number', count(*) - count(value) FROM indicators
