-- Date ranges of payout dates (ISO) and expense dates (their elected format, here ISO with unpadded day and month).
WITH v AS (
  SELECT 'payouts' AS table_name, 'ex_date' AS column_name, trim(ex_date) AS t FROM payouts
  UNION ALL SELECT 'payouts', 'payment_date', trim(payment_date) FROM payouts
  UNION ALL SELECT 'expenses', 'spent_on', trim(spent_on) FROM expenses
), p AS (
  SELECT table_name, column_name,
    regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})$', ['y', 'm', 'd']) AS g FROM v
), d AS (
  SELECT table_name, column_name,
    CAST(TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(g.y AS INTEGER), TRY_CAST(g.m AS INTEGER), TRY_CAST(g.d AS INTEGER)) AS DATE) AS TIMESTAMP) AS ts
  FROM p
)
SELECT table_name, column_name, min(ts) AS min, max(ts) AS max, date_diff('day', min(ts), max(ts)) AS range_days
FROM d GROUP BY 1, 2
