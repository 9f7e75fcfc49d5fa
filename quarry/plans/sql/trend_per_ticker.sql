-- Least-squares price trend of every ticker with three or more panel days.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
), a AS (
  SELECT ticker, count(*) AS points,
    regr_sxx(price, CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE)) AS sxx,
    regr_syy(price, CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE)) AS syy,
    regr_sxy(price, CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE)) AS sxy,
    CAST(date_diff('day', min(date), max(date)) AS DOUBLE) AS span, avg(abs(price)) AS level
  FROM panel GROUP BY ticker HAVING count(*) >= 3
), s AS (
  SELECT ticker, points, span, level,
    CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sxx ELSE 0.0 END AS slope,
    CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 0.0 END AS r_squared FROM a
)
SELECT ticker,
  CASE WHEN abs(slope) <= 1e-12 OR abs(slope) * span <= 0.001 * level THEN 'flat'
       WHEN slope > 0 THEN 'rising' ELSE 'falling' END AS direction,
  slope, r_squared, points
FROM s
