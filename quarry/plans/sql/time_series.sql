-- Indicator rows with a readable ISO date and a value, per series in time order.
SELECT code, CAST(TRY_CAST(trim(date) AS DATE) AS TIMESTAMP) AS date, value
FROM indicators
WHERE code IS NOT NULL AND value IS NOT NULL AND TRY_CAST(trim(date) AS DATE) IS NOT NULL
ORDER BY code, date
