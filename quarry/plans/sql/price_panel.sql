-- One price per ticker and day: the close of the latest delivery.
SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
FROM quotes
WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1, 2
