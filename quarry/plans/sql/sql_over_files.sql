-- Indicator rows of series 11 as stored.
SELECT code, date, value FROM indicators WHERE code = 11
