"""Asset dimension, currency conversion, sector picks and the model portfolio.

The dashboard joins scores to the asset catalog and the latest close, picks
the two best assets of each sector by excess return, labels their market and
weights an equal-share portfolio. Every step is a join or an aggregate over
one row per ticker; the only global values (the latest FX rate, the total
cost) are one-row aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import iso_date

# Catalog priority when a ticker is listed by more than one catalog.
CATALOG_PRIORITY = ("default", "b3", "sp500")
# Country spellings that name each market, compared lower-cased.
BRAZIL_NAMES = ("brasil", "brazil")
US_NAMES = ("eua", "usa", "united states", "estados unidos")
DEFAULT_SECTOR = "Outros"
DIVIDEND_YIELD = 0.065
BROKERAGE_PER_HOLDING = 4.90
SHARES_PER_PICK = 10


def catalog_rank(c: Column, priority=CATALOG_PRIORITY) -> Column:
    out = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        out = F.when(c == F.lit(name), F.lit(i)).otherwise(out)
    return out


def asset_dimension(assets: DataFrame, priority=CATALOG_PRIORITY) -> DataFrame:
    """One asset row per ticker: the earliest catalog in ``priority``, then the lowest position."""
    cols = [c for c in assets.columns if c != "ticker"]
    key = F.struct(catalog_rank(F.col("catalog"), priority).alias("r"),
                   F.col("catalog_position").alias("p"))
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), key)
    return (assets.where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(best.alias("_a"))
            .select("ticker", *[F.col(f"_a.{c}").alias(c) for c in cols]))


def latest_fx(indicators: DataFrame, code: int = 1) -> DataFrame:
    """One row ``fx``: the value of series ``code`` at its greatest date, latest revision."""
    rows = indicators.where((F.col("code") == F.lit(code)) & F.col("value").isNotNull())
    key = F.struct(iso_date(F.col("date")).alias("d"), F.col("loaded_at"), F.col("value"))
    return rows.where(iso_date(F.col("date")).isNotNull()).agg(F.max(key)["value"].alias("fx"))


def convert_currency(latest: DataFrame, assets_dim: DataFrame, fx: DataFrame) -> DataFrame:
    """Closes restated in reais: USD closes times the single latest FX rate.

    No rate, or a zero rate, leaves the close as it is. ``fx`` is one row, so
    its cross join adds a column and nothing else.
    """
    priced = latest.where(F.col("close").isNotNull()).select("ticker", "close")
    dim = assets_dim.select("ticker", "currency")
    out = priced.join(dim, "ticker", "left").crossJoin(F.broadcast(fx))
    usd = (F.col("currency") == F.lit("USD")) & F.col("fx").isNotNull() & (F.col("fx") != 0)
    return out.select("ticker", "currency", "close", "fx",
                      F.when(usd, F.col("close") * F.col("fx")).otherwise(F.col("close")).alias("price"))


def enrich_scores(scores: DataFrame, assets_dim: DataFrame, latest: DataFrame,
                  default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Scores with sector, country, currency and the latest close (inner joins on ticker)."""
    dim = assets_dim.select("ticker", "sector", "country", "currency")
    closes = latest.where(F.col("close").isNotNull()).select(
        "ticker", F.col("date").alias("last_date"), "close")
    return (scores.join(dim, "ticker", "inner").join(closes, "ticker", "inner")
            .select("ticker", "sharpe", "excess_return",
                    F.coalesce(F.col("sector"), F.lit(default_sector)).alias("sector"),
                    "country", "currency", "last_date", "close"))


def top_per_sector(enriched: DataFrame, per_sector: int = 2) -> DataFrame:
    """The ``per_sector`` highest excess returns of each sector, ties to the lower ticker."""
    w = Window.partitionBy("sector").orderBy(F.col("excess_return").desc_nulls_last(), F.col("ticker"))
    return (enriched.withColumn("rank_in_sector", F.row_number().over(w))
            .where(F.col("rank_in_sector") <= per_sector))


def market_label(country: Column, ticker: Column) -> Column:
    """BR or EUA from the country text, else from the ticker's ``.SA`` suffix."""
    low = F.lower(country)
    return (F.when(low.isin(*BRAZIL_NAMES), F.lit("BR"))
            .when(low.isin(*US_NAMES), F.lit("EUA"))
            .when(ticker.endswith(".SA"), F.lit("BR"))
            .otherwise(F.lit("EUA")))


def holdings(picks: DataFrame, fx: DataFrame) -> DataFrame:
    """Picks with their price in reais and their market."""
    usd = (F.col("currency") == F.lit("USD")) & F.col("fx").isNotNull() & (F.col("fx") != 0)
    return (picks.crossJoin(F.broadcast(fx))
            .withColumn("price", F.when(usd, F.col("close") * F.col("fx")).otherwise(F.col("close")))
            .withColumn("market", market_label(F.col("country"), F.col("ticker"))))


def weights(held: DataFrame, shares: int = SHARES_PER_PICK) -> DataFrame:
    """Cost = price × shares and weight = 100 × cost / total cost (null for a zero total)."""
    costed = held.withColumn("shares", F.lit(shares).cast("bigint")) \
                 .withColumn("cost", F.col("price") * F.lit(float(shares)))
    total = costed.agg(F.sum("cost").alias("_total"))
    return (costed.crossJoin(F.broadcast(total))
            .withColumn("weight", F.try_divide(F.lit(100.0) * F.col("cost"),
                                               F.when(F.col("_total") != 0, F.col("_total"))))
            .drop("_total"))


def totals(held: DataFrame, shares: int = SHARES_PER_PICK, dividend_yield: float = DIVIDEND_YIELD,
           brokerage: float = BROKERAGE_PER_HOLDING) -> DataFrame:
    """One row: counts, value per market and in total, projected dividends, brokerage."""
    value = F.col("price") * F.lit(float(shares))
    agg = held.agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum(F.when(F.col("market") == "BR", value)), F.lit(0.0)).alias("value_br"),
        F.coalesce(F.sum(F.when(F.col("market") == "EUA", value)), F.lit(0.0)).alias("value_us"),
    )
    return agg.select(
        "asset_count",
        (F.col("asset_count") * F.lit(shares)).cast("bigint").alias("share_count"),
        "value_br", "value_us",
        (F.col("value_br") + F.col("value_us")).alias("total_value"),
        ((F.col("value_br") + F.col("value_us")) * F.lit(dividend_yield)).alias("projected_dividends"),
        (F.col("asset_count") * F.lit(brokerage)).alias("brokerage"),
    )


def payout_income(payouts: DataFrame) -> DataFrame:
    """Income per portfolio and payment year: count, gross, tax withheld and net.

    Rows sharing a payout id are copies of one payout and count once. A
    missing tax is the warehouse default 0. Payouts without a portfolio form
    their own group (null ``portfolio_id``); the year is that of the ISO
    payment date.
    """
    once = payouts.dropDuplicates(["payout_id"])
    tax = F.coalesce(F.col("tax_withheld"), F.lit(0.0))
    return (once.groupBy("portfolio_id", F.year(iso_date(F.col("payment_date"))).alias("year"))
            .agg(F.count(F.lit(1)).alias("payouts"), F.sum("gross_amount").alias("gross"),
                 F.sum(tax).alias("tax"), F.sum(F.col("gross_amount") - tax).alias("net"))
            .select("portfolio_id", F.col("year").cast("int").alias("year"), "payouts", "gross", "tax", "net"))


def position_values(positions: DataFrame, latest: DataFrame, assets_dim: DataFrame, fx: DataFrame) -> DataFrame:
    """Open positions valued at the latest close.

    market_value = quantity × close and unrealized = market_value − net_cost,
    both in the asset's currency; market_value_brl restates USD values with
    the single latest FX rate. Tickers without a close have null values.
    """
    closes = latest.select("ticker", "close")
    dim = assets_dim.select("ticker", "currency")
    usd = (F.col("currency") == F.lit("USD")) & F.col("fx").isNotNull() & (F.col("fx") != 0)
    value = F.col("quantity") * F.col("close")
    return (positions.join(closes, "ticker", "left").join(dim, "ticker", "left").crossJoin(F.broadcast(fx))
            .select("portfolio_id", "ticker", "quantity", "net_cost", "close", "currency",
                    value.alias("market_value"), (value - F.col("net_cost")).alias("unrealized"),
                    F.when(usd, value * F.col("fx")).otherwise(value).alias("market_value_brl")))
