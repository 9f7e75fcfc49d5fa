-- Benchmark days of series 11 from 2020-01-02 to 2022-12-30 inclusive.
SELECT * FROM (
  SELECT TRY_CAST(date AS DATE) AS date, arg_max(value, loaded_at) / 100.0 AS rate
  FROM indicators
  WHERE code = 11 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1
) WHERE date BETWEEN DATE '2020-01-02' AND DATE '2022-12-30'
