-- All quote rows of the six smallest EUA tickers.
SELECT ticker, date, open, high, low, close, volume FROM quotes
WHERE ticker IN (SELECT DISTINCT ticker FROM assets WHERE country = 'EUA' ORDER BY ticker LIMIT 6)
