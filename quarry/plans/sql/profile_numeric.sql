-- Mean, median, sample deviation, extremes and quartiles of trade measures and expense amounts.
WITH amounts AS (
  SELECT regexp_replace(amount, '[R$€£\s\x{00A0}]', '', 'g') AS t FROM expenses
), a2 AS (
  SELECT CASE WHEN contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.') ELSE t END AS t FROM amounts
), a3 AS (
  SELECT CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t AS DOUBLE) END AS x FROM a2
), v AS (
  SELECT 'trades' AS table_name, 'quantity' AS column_name, quantity AS x FROM trades
  UNION ALL SELECT 'trades', 'unit_price', unit_price FROM trades
  UNION ALL SELECT 'trades', 'fees', fees FROM trades
  UNION ALL SELECT 'expenses', 'amount', CASE WHEN NOT isinf(x) THEN x END FROM a3
)
SELECT table_name, column_name, count(x) AS "values", avg(x) AS mean, quantile_cont(x, 0.5) AS median,
  stddev_samp(x) AS std, min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
FROM v GROUP BY 1, 2
