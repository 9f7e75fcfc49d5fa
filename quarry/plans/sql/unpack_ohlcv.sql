-- Daily bars of every successful chart payload: positions with a close, UTC dates, prices to 4 places (ties away from zero).
WITH b AS (
  SELECT request_id, subject, body FROM api_responses
  WHERE endpoint = 'chart' AND status = 200 AND json_valid(body)
), r AS (
  SELECT request_id, subject,
    CAST(json_extract(body, '$.chart.result[0].timestamp') AS BIGINT[]) AS ts,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].open') AS DECIMAL(38, 10)[]) AS o,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].high') AS DECIMAL(38, 10)[]) AS h,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].low') AS DECIMAL(38, 10)[]) AS l,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].close') AS DECIMAL(38, 10)[]) AS c,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].volume') AS DOUBLE[]) AS v
  FROM b
), bars AS (
  SELECT request_id, subject, i, ts[i] AS t, o[i] AS o, h[i] AS h, l[i] AS l, c[i] AS c, v[i] AS v
  FROM r, generate_series(1, len(ts)) AS g(i)
  WHERE ts IS NOT NULL AND len(ts) > 0
)
SELECT request_id, CAST(i - 1 AS INTEGER) AS position, subject,
  DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS date,
  CAST(round(o, 4) AS DOUBLE) AS open, CAST(round(h, 4) AS DOUBLE) AS high, CAST(round(l, 4) AS DOUBLE) AS low,
  CAST(round(c, 4) AS DOUBLE) AS close,
  coalesce(CAST(v AS BIGINT), 0) AS volume
FROM bars WHERE c IS NOT NULL
