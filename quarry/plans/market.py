"""Ranking and dashboard jobs over the market-data warehouse.

Each job reads the tables it needs from ``base_dir`` with their declared
schemas and returns a DataFrame. Shape of the core plan: scan quotes (pruned
to four columns) → hash aggregate per (ticker, date) → broadcast join with
the benchmark (one row per day, size counted) → one window pass and one
aggregate per ticker over the same partitioning → top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import QuarryError
from ..operators import portfolio as pf
from ..operators import ranking as rk
from ..operators import selection as sel
from ..operators import timeseries as ts
from ..session import materialize
from ..sources.tables import read_table


def load_panel(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """The price panel of the warehouse quotes; ``ranking_no_prices`` when empty."""
    quotes = read_table(spark, base_dir, "quotes")
    if check:
        ts.ensure_rows(ts.price_rows(quotes), "ranking_no_prices")
    return ts.price_panel(quotes)


def load_benchmark(spark: SparkSession, base_dir: str, code: int = 11,
                   start: str | None = None, end: str | None = None) -> tuple[DataFrame, int]:
    """Benchmark rates of series ``code`` in the period, with their counted size."""
    bench = ts.filter_period(ts.benchmark_series(read_table(spark, base_dir, "indicators"), code=code),
                             start, end)
    rows = bench.count()
    if rows == 0:
        raise QuarryError("ranking_no_benchmark", code=code)
    return bench, rows


def load_paired(spark: SparkSession, base_dir: str, code: int = 11, start: str | None = None,
                end: str | None = None, panel: DataFrame | None = None) -> DataFrame:
    if panel is None:
        panel = load_panel(spark, base_dir)
    bench, _ = load_benchmark(spark, base_dir, code, start, end)
    return ts.pair_with_benchmark(panel, bench)


def load_scores(spark: SparkSession, base_dir: str, code: int = 11, **kw) -> DataFrame:
    return rk.score(load_paired(spark, base_dir, code, **kw))


# -- jobs ---------------------------------------------------------------------

def price_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price per ticker and day, the latest delivery winning."""
    return load_panel(spark, base_dir)


def benchmark_series_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Daily rates of series ``code`` as fractions, latest revision per day."""
    return load_benchmark(spark, base_dir, code)[0]


def filter_period_job(spark: SparkSession, base_dir: str, code: int = 11,
                      start: str = "2020-01-02", end: str = "2022-12-30") -> DataFrame:
    """The benchmark limited to a period, both ends inclusive."""
    return ts.filter_period(ts.benchmark_series(read_table(spark, base_dir, "indicators"), code=code),
                            start, end)


def pair_with_benchmark_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Prices paired with the same day's benchmark rate."""
    return load_paired(spark, base_dir, code)


def daily_returns_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Daily and excess returns over the paired days."""
    return ts.daily_returns(load_paired(spark, base_dir, code))


def score_assets_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Scores of every ticker with at least two paired days."""
    return load_scores(spark, base_dir, code)


def rank_assets_job(spark: SparkSession, base_dir: str, code: int = 11, top: int = 10,
                    minimum_days: int = rk.MIN_TRADING_DAYS) -> DataFrame:
    """The ``top`` tickers by Sharpe ratio with at least ``minimum_days`` paired days."""
    return rk.rank_checked(load_scores(spark, base_dir, code), top, minimum_days)


def rank_extremes_job(spark: SparkSession, base_dir: str, code: int = 11, count: int = 10) -> DataFrame:
    """Leaders and laggards of the full ranking, with their rank."""
    out = rk.rank_extremes(materialize(load_scores(spark, base_dir, code)), count)
    return out.select("ticker", "rank", "sharpe")


def rank_by_year_job(spark: SparkSession, base_dir: str, code: int = 11, top: int = 10,
                     minimum_days: int = rk.MIN_TRADING_DAYS) -> DataFrame:
    """The top tickers of every calendar year, scored within that year only."""
    paired = load_paired(spark, base_dir, code).withColumn("year", F.year("date"))
    scores = rk.score(paired, keys=("year", "ticker"))
    ranked = rk.rank_within(scores, "year", top, minimum_days)
    return ranked.select(F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"),
                         "ticker", "days", "total_return", "excess_return", "volatility", "sharpe",
                         "max_drawdown")


def score_reasons_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Ordered reason codes of every eligible ticker."""
    return rk.score_reasons(load_scores(spark, base_dir, code))


def ranking_summary_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """The headline row of the ranking screen."""
    panel = load_panel(spark, base_dir)
    scores = rk.score(load_paired(spark, base_dir, code, panel=panel))
    return rk.check_summary(rk.ranking_summary(scores, panel))


def latest_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last quote date and last known close per ticker, from raw quotes."""
    return ts.latest_prices(read_table(spark, base_dir, "quotes"))


def _enriched(spark: SparkSession, base_dir: str, code: int = 11, minimum_days: int = rk.MIN_TRADING_DAYS,
              countries=(), sectors=()) -> DataFrame:
    quotes = read_table(spark, base_dir, "quotes")
    assets = read_table(spark, base_dir, "assets")
    panel = load_panel(spark, base_dir)
    panel = sel.filter_by_attributes(panel, assets, countries, sectors)
    scores = rk.eligible(rk.score(load_paired(spark, base_dir, code, panel=panel)), minimum_days)
    return pf.enrich_scores(scores, pf.asset_dimension(assets), ts.latest_prices(quotes))


def enrich_scores_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """Eligible scores with sector, country, currency and the latest close."""
    return _enriched(spark, base_dir, code)


def convert_currency_job(spark: SparkSession, base_dir: str, fx_code: int = 1) -> DataFrame:
    """Latest closes restated in reais with the single latest FX rate."""
    quotes = read_table(spark, base_dir, "quotes")
    dim = pf.asset_dimension(read_table(spark, base_dir, "assets"))
    fx = pf.latest_fx(read_table(spark, base_dir, "indicators"), fx_code)
    return pf.convert_currency(ts.latest_prices(quotes), dim, fx)


def top_per_sector_job(spark: SparkSession, base_dir: str, code: int = 11) -> DataFrame:
    """The two best tickers of each sector by excess return."""
    picks = pf.top_per_sector(_enriched(spark, base_dir, code))
    return picks.select("sector", F.col("rank_in_sector").cast("int").alias("rank_in_sector"),
                        "ticker", "excess_return", "sharpe")


def _holdings(spark: SparkSession, base_dir: str, code: int = 11, fx_code: int = 1,
              countries=(), sectors=()) -> DataFrame:
    picks = pf.top_per_sector(_enriched(spark, base_dir, code, countries=countries, sectors=sectors))
    fx = pf.latest_fx(read_table(spark, base_dir, "indicators"), fx_code)
    return pf.holdings(picks, fx)


def portfolio_holdings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector picks with their market and price in reais."""
    return _holdings(spark, base_dir).select("sector", "ticker", "price", "market")


def portfolio_weights_job(spark: SparkSession, base_dir: str, shares: int = pf.SHARES_PER_PICK) -> DataFrame:
    """Cost and weight of each pick in the equal-share portfolio."""
    return pf.weights(_holdings(spark, base_dir), shares).select(
        "ticker", "sector", "price", "shares", "cost", "weight")


def portfolio_totals_job(spark: SparkSession, base_dir: str, shares: int = pf.SHARES_PER_PICK) -> DataFrame:
    """One row of portfolio totals."""
    return pf.totals(_holdings(spark, base_dir), shares)


def sector_portfolio(spark: SparkSession, base_dir: str, code: int = 11,
                     minimum_days: int = rk.MIN_TRADING_DAYS, shares: int = pf.SHARES_PER_PICK,
                     countries=(), sectors=()) -> tuple[DataFrame, DataFrame]:
    """The model portfolio and its one-row totals, after the optional filters.

    Fails with ``ranking_history_too_short`` when no filtered ticker is eligible.
    """
    quotes = read_table(spark, base_dir, "quotes")
    assets = read_table(spark, base_dir, "assets")
    panel = sel.filter_by_attributes(load_panel(spark, base_dir), assets, countries, sectors)
    scores = rk.eligible(rk.score(load_paired(spark, base_dir, code, panel=panel)), minimum_days)
    scores = materialize(scores)
    if scores.isEmpty():
        raise QuarryError("ranking_history_too_short", minimum_days=minimum_days)
    enriched = pf.enrich_scores(scores, pf.asset_dimension(assets), ts.latest_prices(quotes))
    fx = pf.latest_fx(read_table(spark, base_dir, "indicators"))
    held = pf.holdings(pf.top_per_sector(enriched), fx)
    weighted = pf.weights(held, shares).select(
        "sector", "ticker", "excess_return", "price", "market", "cost", "weight")
    return weighted, pf.totals(held, shares)


def sector_portfolio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's model portfolio, one row per pick."""
    return sector_portfolio(spark, base_dir)[0]


def filter_by_attributes_job(spark: SparkSession, base_dir: str,
                             countries=("Brasil", "EUA"), sectors=("Financeiro", "Financials")) -> DataFrame:
    """Panel rows of tickers in the chosen countries and sectors."""
    return sel.filter_by_attributes(load_panel(spark, base_dir, check=False),
                                    read_table(spark, base_dir, "assets"), countries, sectors)


def search_assets_job(spark: SparkSession, base_dir: str, query: str = "fin") -> DataFrame:
    """Panel rows of tickers whose ticker or sector contains the query."""
    return sel.search_assets(load_panel(spark, base_dir, check=False),
                             read_table(spark, base_dir, "assets"), query)


def facet_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct countries and sectors of the catalog."""
    return sel.facet_values(read_table(spark, base_dir, "assets")).select(
        "facet", "value", F.col("position").cast("int").alias("position"))


def terminal_ranking(spark: SparkSession, base_dir: str, code: int = 12, start: str = "2019-01-02",
                     end: str = "2024-12-30", query: str = "sa", count: int = 10,
                     minimum_days: int = rk.MIN_TRADING_DAYS) -> DataFrame:
    """The terminal's leaders and laggards, with reasons, for a search and a period."""
    assets = read_table(spark, base_dir, "assets")
    panel = sel.search_assets(load_panel(spark, base_dir), assets, query)
    scores = materialize(rk.score(load_paired(spark, base_dir, code, start, end, panel=panel)))
    if rk.eligible(scores, minimum_days).isEmpty():
        raise QuarryError("ranking_history_too_short", minimum_days=minimum_days)
    picked = rk.rank_extremes(scores, count, minimum_days)
    return rk.with_reasons(picked).select(
        "rank", "ticker", "days", "total_return", "excess_return", "volatility", "sharpe",
        "max_drawdown", "rsi", "above_trend", "reasons")


def terminal_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return terminal_ranking(spark, base_dir)
