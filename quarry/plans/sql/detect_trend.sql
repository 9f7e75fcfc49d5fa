-- Least-squares trend of the exchange-rate series (code 1) per day.
WITH p AS (
  SELECT CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(date AS DATE)) AS DOUBLE) AS x, value AS y
  FROM indicators WHERE code = 1 AND TRY_CAST(date AS DATE) IS NOT NULL AND value IS NOT NULL
), a AS (
  SELECT count(*) AS points, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
    max(x) - min(x) AS span, avg(abs(y)) AS level FROM p
), s AS (
  SELECT points, span, level,
    CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sxx ELSE 0.0 END AS slope,
    CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 0.0 END AS r_squared FROM a
)
SELECT 'value' AS column_name,
  CASE WHEN abs(slope) <= 1e-12 OR abs(slope) * span <= 0.001 * level THEN 'flat'
       WHEN slope > 0 THEN 'rising' ELSE 'falling' END AS direction,
  slope, r_squared, points
FROM s
