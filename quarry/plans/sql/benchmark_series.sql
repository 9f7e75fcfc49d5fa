-- Daily rates of series 11 as fractions, latest revision of each day.
SELECT TRY_CAST(date AS DATE) AS date, arg_max(value, loaded_at) / 100.0 AS rate
FROM indicators
WHERE code = 11 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1
