"""Risk-adjusted scoring and ranking of assets against a daily benchmark.

Scores come from one window pass per ticker (row position, history length,
previous price, running peak) followed by one aggregate over the same
partitioning, so the paired panel is shuffled once. Returns compound, excess
volatility is annualised with the square root of 252 and the Sharpe ratio
compares annualised geometric returns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import QuarryError

TRADING_DAYS_PER_YEAR = 252
MIN_TRADING_DAYS = 60
TOP_BY_DEFAULT = 10
RSI_WINDOW = 14
TREND_WINDOW = 50
OVERBOUGHT = 70.0
OVERSOLD = 30.0
CALM_VOLATILITY = 0.25
DEEP_DRAWDOWN = -0.30
MIN_VOLATILITY = 1e-4

SCORE_COLUMNS = ("ticker", "days", "total_return", "benchmark_return", "excess_return",
                 "volatility", "sharpe", "max_drawdown", "rsi", "above_trend")


def _annualised(total: Column, periods: Column, trading_days: int) -> Column:
    """(1 + total)^(trading_days / periods) − 1, or 0 for no periods or a total loss."""
    return (F.when((periods <= 0) | (total <= -1), F.lit(0.0))
            .otherwise(F.pow(F.lit(1.0) + total, F.lit(float(trading_days)) / periods) - F.lit(1.0)))


def score(paired: DataFrame, keys: tuple[str, ...] = ("ticker",), min_days: int = 2,
          rsi_window: int = RSI_WINDOW, trend_window: int = TREND_WINDOW,
          trading_days: int = TRADING_DAYS_PER_YEAR, min_volatility: float = MIN_VOLATILITY) -> DataFrame:
    """Scores of every group in ``keys`` over its paired days, in date order.

    ``paired`` has ``keys``, ``date``, ``price`` and ``rate``. Groups with fewer
    than ``min_days`` paired days are left out.

    RSI uses Wilder's smoothing with alpha = 1/``rsi_window`` seeded by the
    first change; as a closed form, change c of m weighs (1−α)^(m−1) for c = 1
    and α(1−α)^(m−c) after, which a window position gives without a UDF.
    """
    alpha = 1.0 / rsi_window
    w = Window.partitionBy(*keys).orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = paired.select(
        *keys, "date", "price", "rate",
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.lag("price").over(w).alias("_prev"),
        F.max("price").over(upto).alias("_peak"),
    )
    i, n, price, prev, rate = F.col("_i"), F.col("_n"), F.col("price"), F.col("_prev"), F.col("rate")
    is_return = i >= 2
    ret = F.try_divide(price, prev) - F.lit(1.0)
    change = price - prev
    weight = F.pow(F.lit(1.0 - alpha), (n - i).cast("double")) * F.when(i >= 3, F.lit(alpha)).otherwise(F.lit(1.0))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.max(F.when(is_return, prev == 0)).alias("_zero_prev"),
        F.product(F.when(is_return, F.lit(1.0) + ret)).alias("_growth"),
        F.product(F.when(is_return, F.lit(1.0) + rate)).alias("_bench_growth"),
        F.stddev_samp(F.when(is_return, ret - rate)).alias("_sd"),
        F.min(F.try_divide(price, F.col("_peak")) - F.lit(1.0)).alias("max_drawdown"),
        F.sum(F.when(is_return, weight * F.greatest(change, F.lit(0.0)))).alias("_gain"),
        F.sum(F.when(is_return, weight * F.greatest(-change, F.lit(0.0)))).alias("_loss"),
        F.max_by(price, F.col("date")).alias("_last"),
        F.avg(F.when(i > n - F.lit(trend_window), price)).alias("_trend_mean"),
    ).where(F.col("days") >= F.lit(min_days))
    m = F.col("days") - F.lit(1)
    broken = F.coalesce(F.col("_zero_prev"), F.lit(False))
    total = F.when(~broken, F.col("_growth") - F.lit(1.0))
    bench = F.col("_bench_growth") - F.lit(1.0)
    vol = F.when(~broken, F.col("_sd") * F.lit(math.sqrt(trading_days)))
    out = agg.select(
        *keys, "days",
        total.alias("total_return"),
        bench.alias("benchmark_return"),
        vol.alias("volatility"),
        "max_drawdown", "_gain", "_loss", "_last", "_trend_mean",
    )
    sharpe = F.when(
        F.col("volatility").isNotNull(),
        (_annualised(F.col("total_return"), m, trading_days) - _annualised(F.col("benchmark_return"), m, trading_days))
        / F.greatest(F.col("volatility"), F.lit(min_volatility)),
    )
    rsi = (F.when(m < F.lit(rsi_window), F.lit(None).cast("double"))
           .when(F.col("_loss") == 0, F.lit(100.0))
           .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_gain") / F.col("_loss"))))
    above = (F.col("days") >= F.lit(trend_window)) & (F.col("_last") > F.col("_trend_mean"))
    return out.select(
        *keys, "days", "total_return", "benchmark_return",
        (F.col("total_return") - F.col("benchmark_return")).alias("excess_return"),
        "volatility", sharpe.alias("sharpe"), "max_drawdown", rsi.alias("rsi"),
        F.coalesce(above, F.lit(False)).alias("above_trend"),
    )


def rank_order(*extra: str) -> list[Column]:
    """Sharpe descending with nulls last, ties to the lower ticker."""
    return [F.col("sharpe").desc_nulls_last(), F.col("ticker").asc(), *[F.col(e) for e in extra]]


def eligible(scores: DataFrame, minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    return scores.where(F.col("days") >= F.lit(minimum_days))


def rank(scores: DataFrame, top: int = TOP_BY_DEFAULT, minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """The ``top`` eligible tickers by Sharpe (a distributed top-k, no full sort)."""
    return eligible(scores, minimum_days).orderBy(*rank_order()).limit(top)


def rank_checked(scores: DataFrame, top: int = TOP_BY_DEFAULT,
                 minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """``rank`` that fails with ``ranking_history_too_short`` when no ticker is eligible.

    The result has at most ``top`` rows, so it is computed once and handed back
    as a local relation instead of being recomputed by the caller.
    """
    ranked = rank(scores, top, minimum_days)
    rows = ranked.collect()
    if not rows:
        raise QuarryError("ranking_history_too_short", minimum_days=minimum_days)
    return ranked.sparkSession.createDataFrame(rows, ranked.schema)


def rank_extremes(scores: DataFrame, count: int = TOP_BY_DEFAULT,
                  minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """The first ``count // 2`` and last ``count − count // 2`` ranked tickers, each once.

    Both ends are distributed top-k scans; the rank of the tail comes from the
    total number of ranked tickers, so no global sort numbers every row.
    """
    ranked = eligible(scores, minimum_days)
    total = ranked.count()
    if total <= count:
        head = ranked.orderBy(*rank_order()).limit(count)
        return head.select("*", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint").alias("rank"))
    first = count // 2
    last = count - first
    head = ranked.orderBy(*rank_order()).limit(first)
    head = head.select("*", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint").alias("rank"))
    reverse = [F.col("sharpe").asc_nulls_first(), F.col("ticker").desc()]
    tail = ranked.orderBy(*reverse).limit(last)
    tail = tail.select("*", (F.lit(total + 1) - F.row_number().over(Window.orderBy(*reverse))).cast("bigint").alias("rank"))
    return head.unionByName(tail)


def rank_within(scores: DataFrame, group: str, top: int = TOP_BY_DEFAULT,
                minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """Top ``top`` tickers by Sharpe within each value of ``group``, with their rank."""
    w = Window.partitionBy(group).orderBy(*rank_order())
    return (eligible(scores, minimum_days)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top))


def _percent(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.1f%%", F.abs(c) * F.lit(100.0)))


def reason_array(excess: Column, volatility: Column, drawdown: Column, rsi: Column,
                 above_trend: Column, trend_window: int = TREND_WINDOW) -> Column:
    """Ordered reason codes with their display parameter, as an array of structs."""
    def item(code, name, value):
        return F.struct(code.alias("code"), F.lit(name).alias("param_name"), value.alias("param_value"))

    extreme = (F.when(rsi >= OVERBOUGHT, F.lit("reason_overbought"))
               .when(rsi <= OVERSOLD, F.lit("reason_oversold")))
    return F.array_compact(F.array(
        item(F.when(excess >= 0, F.lit("reason_beat_benchmark")).otherwise(F.lit("reason_lost_to_benchmark")),
             "excess", _percent(excess)),
        item(F.when(volatility < CALM_VOLATILITY, F.lit("reason_calm")).otherwise(F.lit("reason_volatile")),
             "volatility", _percent(volatility)),
        item(F.when(drawdown <= DEEP_DRAWDOWN, F.lit("reason_deep_drawdown")).otherwise(F.lit("reason_shallow_drawdown")),
             "drawdown", _percent(drawdown)),
        item(F.when(above_trend, F.lit("reason_above_trend")).otherwise(F.lit("reason_below_trend")),
             "window", F.lit(str(trend_window))),
        F.when(extreme.isNotNull(), item(extreme, "rsi", F.format_string("%.0f", rsi))),
    ))


def with_reasons(scores: DataFrame) -> DataFrame:
    """Scores plus ``reasons``: the ordered reason codes as an array of text."""
    arr = reason_array(F.col("excess_return"), F.col("volatility"), F.col("max_drawdown"),
                       F.col("rsi"), F.col("above_trend"))
    return scores.withColumn("reasons", F.transform(arr, lambda r: r["code"]))


def score_reasons(scores: DataFrame, minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """One row per (ticker, position) of the ordered reasons, from position 1."""
    arr = reason_array(F.col("excess_return"), F.col("volatility"), F.col("max_drawdown"),
                       F.col("rsi"), F.col("above_trend"))
    return (eligible(scores, minimum_days)
            .select("ticker", F.posexplode(arr).alias("pos", "r"))
            .select("ticker", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("r.code").alias("code"), F.col("r.param_name").alias("param_name"),
                    F.col("r.param_value").alias("param_value")))


def ranking_summary(scores: DataFrame, panel: DataFrame,
                    minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """One headline row: leader, laggard, calmest, coverage and the panel's dates.

    Two one-row aggregates (scores and panel) joined side by side.
    """
    ranked = eligible(scores, minimum_days)
    key = F.struct(F.col("sharpe").isNull(), -F.col("sharpe"), F.col("ticker"))
    calm = F.when(F.col("volatility").isNotNull(), F.struct(F.col("volatility"), key))
    head = ranked.agg(
        F.min_by("ticker", key).alias("best_ticker"),
        F.min_by("excess_return", key).alias("best_excess"),
        F.max_by("ticker", key).alias("worst_ticker"),
        F.max_by("excess_return", key).alias("worst_excess"),
        F.min_by("benchmark_return", key).alias("leader_benchmark_return"),
        F.min_by("days", key).alias("leader_days"),
        F.min_by("ticker", calm).alias("calmest_ticker"),
        F.min_by("volatility", calm).alias("calmest_volatility"),
        F.count(F.lit(1)).alias("ranked_count"),
    )
    cover = panel.agg(
        F.count_distinct("ticker").alias("universe_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return head.crossJoin(cover)


def check_summary(summary: DataFrame, minimum_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """Fail with ``ranking_history_too_short`` when the summary ranked nothing."""
    rows = summary.collect()
    if not rows or rows[0]["ranked_count"] == 0:
        raise QuarryError("ranking_history_too_short", minimum_days=minimum_days)
    return summary.sparkSession.createDataFrame(rows, summary.schema)
