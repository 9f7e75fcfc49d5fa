-- Portfolios as text, timestamps as ISO text in UTC with microseconds; empty text reads back as null.
SELECT CAST(portfolio_id AS VARCHAR) AS portfolio_id, nullif(name, '') AS name, nullif(description, '') AS description,
  nullif(target_allocation, '') AS target_allocation, CAST(currency_id AS VARCHAR) AS currency_id,
  strftime(CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%fZ') AS created_at
FROM portfolios
