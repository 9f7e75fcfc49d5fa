-- The twenty largest single payouts, ties to the lower ticker.
SELECT CAST(row_number() OVER (ORDER BY gross_amount DESC, ticker) AS INTEGER) AS rank, ticker, gross_amount
FROM payouts WHERE ticker IS NOT NULL AND gross_amount IS NOT NULL
ORDER BY gross_amount DESC, ticker LIMIT 20
