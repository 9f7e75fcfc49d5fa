-- Twenty equal-width bins of payout amounts, the last one closed.
WITH v AS (SELECT gross_amount AS x FROM payouts WHERE gross_amount IS NOT NULL AND NOT isnan(gross_amount)),
lim AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, CASE WHEN min(x) = max(x) THEN 1 ELSE 20 END AS nb FROM v),
w AS (SELECT lo, hi, nb, (hi - lo) / nb AS w FROM lim WHERE n > 0),
b AS (
  SELECT CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, nb) END AS bin
  FROM v, w
),
grid AS (SELECT CAST(g AS INTEGER) AS bin, lo, w FROM w, generate_series(1, nb) AS t(g))
SELECT grid.bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
  (SELECT count(*) FROM b WHERE b.bin = grid.bin) AS count
FROM grid
