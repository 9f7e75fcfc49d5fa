-- Constituents with a symbol as catalog rows with constant US market fields.
SELECT trim(symbol) AS ticker, trim(security) AS name, 'acao' AS type, 'EUA' AS country, 'USD' AS currency,
  CASE WHEN trim(gics_sector) = '' OR gics_sector IS NULL THEN 'Desconhecido' ELSE trim(gics_sector) END AS sector,
  'NYSE/NASDAQ' AS exchange
FROM constituents WHERE symbol IS NOT NULL AND trim(symbol) <> ''
