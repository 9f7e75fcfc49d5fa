-- Payout income per portfolio and payment year, copies of a payout counted once.
WITH once AS (SELECT DISTINCT ON (payout_id) * FROM payouts)
SELECT portfolio_id, CAST(year(TRY_CAST(payment_date AS DATE)) AS INTEGER) AS year, count(*) AS payouts,
  sum(gross_amount) AS gross, sum(coalesce(tax_withheld, 0)) AS tax,
  sum(gross_amount - coalesce(tax_withheld, 0)) AS net
FROM once GROUP BY 1, 2
