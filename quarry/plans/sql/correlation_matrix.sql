-- Pearson correlation and pairwise-complete count of every ordered pair of trade measures.
WITH v AS (SELECT quantity, unit_price, fees FROM trades),
pairs AS (
  SELECT * FROM (VALUES ('quantity', 'quantity'), ('quantity', 'unit_price'), ('quantity', 'fees'),
    ('unit_price', 'quantity'), ('unit_price', 'unit_price'), ('unit_price', 'fees'),
    ('fees', 'quantity'), ('fees', 'unit_price'), ('fees', 'fees')) AS t(col_a, col_b)
),
long AS (
  SELECT p.col_a, p.col_b,
    CASE p.col_a WHEN 'quantity' THEN v.quantity WHEN 'unit_price' THEN v.unit_price ELSE v.fees END AS x,
    CASE p.col_b WHEN 'quantity' THEN v.quantity WHEN 'unit_price' THEN v.unit_price ELSE v.fees END AS y
  FROM pairs p, v
)
SELECT col_a, col_b, regr_count(y, x) AS n,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN
    CASE WHEN col_a = col_b THEN 1.0 ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END END AS r
FROM long GROUP BY col_a, col_b
