-- Every day of the quotes' date range with calendar attributes and fixed holidays.
WITH r AS (SELECT min(TRY_CAST(date AS DATE)) AS lo, max(TRY_CAST(date AS DATE)) AS hi FROM quotes),
d AS (SELECT CAST(g AS DATE) AS date FROM r, generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)),
f AS (
  SELECT date, (month(date), day(date)) IN ((1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)) AS is_holiday
  FROM d
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
  CAST(quarter(date) AS INTEGER) AS quarter, CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS half,
  CAST(dayofweek(date) AS INTEGER) AS day_of_week,
  dayofweek(date) BETWEEN 1 AND 5 AND NOT is_holiday AS is_business_day, is_holiday
FROM f
