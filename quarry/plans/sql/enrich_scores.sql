-- Eligible scores with sector, country, currency and the latest close.
WITH panel AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date, arg_max(close, loaded_at) AS price
  FROM quotes
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
),
bench AS (
  SELECT TRY_CAST(date AS DATE) AS date, arg_max(value, loaded_at) / 100.0 AS rate
  FROM indicators
  WHERE code = 11 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY 1
),
paired AS (
  SELECT p.ticker, p.date, p.price, b.rate FROM panel p JOIN bench b ON p.date = b.date
),
w AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker ORDER BY date) AS i,
    count(*) OVER (PARTITION BY ticker) AS n,
    lag(price) OVER (PARTITION BY ticker ORDER BY date) AS prev,
    max(price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM paired
),
agg AS (
  SELECT ticker, count(*) AS days,
    bool_or(i >= 2 AND prev = 0) AS zero_prev,
    product(CASE WHEN i >= 2 THEN 1 + (price / NULLIF(prev, 0) - 1) END) AS growth,
    product(CASE WHEN i >= 2 THEN 1 + rate END) AS bench_growth,
    stddev_samp(CASE WHEN i >= 2 THEN (price / NULLIF(prev, 0) - 1) - rate END) AS sd,
    min(price / NULLIF(peak, 0) - 1) AS max_drawdown,
    sum(CASE WHEN i >= 2 THEN pow(13.0 / 14.0, n - i) * (CASE WHEN i >= 3 THEN 1.0 / 14.0 ELSE 1.0 END)
        * greatest(price - prev, 0) END) AS gain,
    sum(CASE WHEN i >= 2 THEN pow(13.0 / 14.0, n - i) * (CASE WHEN i >= 3 THEN 1.0 / 14.0 ELSE 1.0 END)
        * greatest(prev - price, 0) END) AS loss,
    arg_max(price, date) AS last_price,
    avg(CASE WHEN i > n - 50 THEN price END) AS trend_mean
  FROM w GROUP BY ticker HAVING count(*) >= 2
),
s1 AS (
  SELECT ticker, days, days - 1 AS m,
    CASE WHEN NOT coalesce(zero_prev, false) THEN growth - 1 END AS total_return,
    bench_growth - 1 AS benchmark_return,
    CASE WHEN NOT coalesce(zero_prev, false) THEN sd * sqrt(252) END AS volatility,
    max_drawdown, gain, loss, last_price, trend_mean
  FROM agg
),
scores AS (
  SELECT ticker, days, total_return, benchmark_return,
    total_return - benchmark_return AS excess_return,
    volatility,
    CASE WHEN volatility IS NOT NULL THEN
      ((CASE WHEN m <= 0 OR total_return <= -1 THEN 0 ELSE pow(1 + total_return, 252.0 / m) - 1 END)
       - (CASE WHEN m <= 0 OR benchmark_return <= -1 THEN 0 ELSE pow(1 + benchmark_return, 252.0 / m) - 1 END))
      / greatest(volatility, 1e-4) END AS sharpe,
    max_drawdown,
    CASE WHEN m < 14 THEN NULL WHEN loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + gain / loss) END AS rsi,
    coalesce(days >= 50 AND last_price > trend_mean, false) AS above_trend
  FROM s1
),
dim AS (
  SELECT ticker, arg_min((sector, country, currency), (CASE catalog WHEN 'default' THEN 0 WHEN 'b3' THEN 1 WHEN 'sp500' THEN 2 ELSE 3 END, catalog_position)) AS a
  FROM assets WHERE ticker IS NOT NULL GROUP BY ticker
),
latest AS (
  SELECT ticker, max(TRY_CAST(date AS DATE)) AS last_date,
    arg_max(close, (TRY_CAST(date AS DATE), loaded_at)) FILTER (WHERE close IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL) AS close
  FROM quotes WHERE ticker IS NOT NULL GROUP BY ticker
),
enriched AS (
  SELECT s.ticker, s.sharpe, s.excess_return, coalesce(d.a[1], 'Outros') AS sector, d.a[2] AS country, d.a[3] AS currency,
    l.last_date, l.close
  FROM scores s JOIN dim d ON d.ticker = s.ticker JOIN latest l ON l.ticker = s.ticker
  WHERE s.days >= 60 AND l.close IS NOT NULL
),
picks AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY excess_return DESC NULLS LAST, ticker) AS INTEGER) AS rank_in_sector
    FROM enriched) WHERE rank_in_sector <= 2
),
fx AS (
  SELECT arg_max(value, (TRY_CAST(date AS DATE), loaded_at)) AS fx
  FROM indicators WHERE code = 1 AND value IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
),
held AS (
  SELECT p.*, CASE WHEN p.currency = 'USD' AND fx.fx IS NOT NULL AND fx.fx <> 0 THEN p.close * fx.fx ELSE p.close END AS price,
    CASE WHEN lower(p.country) IN ('brasil', 'brazil') THEN 'BR'
         WHEN lower(p.country) IN ('eua', 'usa', 'united states', 'estados unidos') THEN 'EUA'
         WHEN suffix(p.ticker, '.SA') THEN 'BR' ELSE 'EUA' END AS market
  FROM picks p CROSS JOIN fx
)
SELECT ticker, sharpe, excess_return, sector, country, currency, last_date, close FROM enriched
