-- Quotes of the tickers the ingestion loads: their chosen payload's bars with a close.
WITH requested AS (SELECT DISTINCT subject AS ticker FROM api_responses WHERE endpoint = 'chart'),
chosen AS (
  SELECT subject AS ticker, arg_max(body, (attempt, requested_at, request_id)) AS body
  FROM api_responses WHERE endpoint = 'chart' AND status = 200 GROUP BY subject
), r AS (
  SELECT ticker,
    CASE WHEN json_valid(body) THEN json_array_length(json_extract(body, '$.chart.result')) END AS results,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].timestamp') AS BIGINT[]) END AS ts,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].close') AS DOUBLE[]) END AS c,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].open') AS DECIMAL(38, 10)[]) END AS od,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].high') AS DECIMAL(38, 10)[]) END AS hd,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].low') AS DECIMAL(38, 10)[]) END AS ld,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].close') AS DECIMAL(38, 10)[]) END AS cd,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].volume') AS DOUBLE[]) END AS vd
  FROM chosen
), bars AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(ts[i] / 86400) AS INTEGER) AS date
  FROM r, generate_series(1, len(ts)) AS g(i)
  WHERE ts IS NOT NULL AND len(ts) > 0 AND c[i] IS NOT NULL
), per_day AS (SELECT ticker, date, count(*) AS n FROM bars GROUP BY 1, 2),
per_ticker AS (SELECT ticker, sum(n) AS bars, max(n) AS most FROM per_day GROUP BY 1),
facts AS (
  SELECT q.ticker, q.ticker IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL) AS listed,
    r.results, p.bars, p.most
  FROM requested q LEFT JOIN r ON r.ticker = q.ticker LEFT JOIN per_ticker p ON p.ticker = q.ticker
), decided AS (
  SELECT ticker, bars,
    CASE WHEN NOT listed THEN 'not_in_catalog'
         WHEN coalesce(results, 0) < 1 THEN 'fetch_failed'
         WHEN coalesce(bars, 0) = 0 THEN 'no_quotes'
         WHEN most > 1 THEN 'duplicate_key' END AS reason
  FROM facts
),
loaded AS (SELECT ticker FROM decided WHERE reason IS NULL)
SELECT r.ticker, DATE '1970-01-01' + CAST(floor(ts[i] / 86400) AS INTEGER) AS date,
  CAST(round(od[i], 4) AS DOUBLE) AS open, CAST(round(hd[i], 4) AS DOUBLE) AS high,
  CAST(round(ld[i], 4) AS DOUBLE) AS low, CAST(round(cd[i], 4) AS DOUBLE) AS close,
  coalesce(CAST(vd[i] AS BIGINT), 0) AS volume
FROM r, generate_series(1, len(ts)) AS g(i)
WHERE r.ticker IN (SELECT ticker FROM loaded) AND cd[i] IS NOT NULL
