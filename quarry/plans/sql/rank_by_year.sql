-- The ten best tickers of each calendar year, scored within the year.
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
  SELECT year(p.date) AS year, p.ticker, p.date, p.price, b.rate FROM panel p JOIN bench b ON p.date = b.date
),
w AS (
  SELECT *,
    row_number() OVER (PARTITION BY year, ticker ORDER BY date) AS i,
    count(*) OVER (PARTITION BY year, ticker) AS n,
    lag(price) OVER (PARTITION BY year, ticker ORDER BY date) AS prev,
    max(price) OVER (PARTITION BY year, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM paired
),
agg AS (
  SELECT year, ticker, count(*) AS days,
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
  FROM w GROUP BY year, ticker HAVING count(*) >= 2
),
s1 AS (
  SELECT year, ticker, days, days - 1 AS m,
    CASE WHEN NOT coalesce(zero_prev, false) THEN growth - 1 END AS total_return,
    bench_growth - 1 AS benchmark_return,
    CASE WHEN NOT coalesce(zero_prev, false) THEN sd * sqrt(252) END AS volatility,
    max_drawdown, gain, loss, last_price, trend_mean
  FROM agg
),
scores AS (
  SELECT year, ticker, days, total_return, benchmark_return,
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY sharpe DESC NULLS LAST, ticker) AS rank FROM scores WHERE days >= 60
)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, ticker, days, total_return, excess_return, volatility, sharpe, max_drawdown
FROM ranked WHERE rank <= 10
