"""Warehouse views: positions, the calendar dimension and the asset views.

The asset views read a snowflake of small dimensions (category, status,
sector, macro sector, exchange, country, currency, issuer, fund segment).
``asset_snowflake`` derives those dimensions from the flat catalog with
Spark, with hashed surrogate keys, so the views can be served from either
shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .portfolio import BRAZIL_NAMES, US_NAMES

# Fixed-date holidays as (month, day): New Year, Tiradentes, Labour Day,
# Independence, Our Lady of Aparecida, All Souls, Republic, Christmas.
FIXED_HOLIDAYS = ((1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25))
# Canonical country names of the two markets.
COUNTRY_BRAZIL = "Brasil"
COUNTRY_US = "Estados Unidos"
REIT_TYPE = "FII"


def positions(trades: DataFrame, transaction_types: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Net quantity and net cost per (portfolio, ticker); closed positions dropped.

    quantity = Σ quantity × direction; net_cost = Σ (quantity × price ×
    direction + fees), a null fee counting as 0. Trades are aggregated per
    (portfolio, ticker) before the portfolio names are joined, so a hot
    portfolio is reduced map-side instead of being shuffled whole.
    """
    types = transaction_types.select("transaction_type_id", "direction")
    signed = trades.join(types, "transaction_type_id", "inner")
    d = F.col("direction").cast("double")
    agg = signed.groupBy("portfolio_id", "ticker").agg(
        F.sum(F.col("quantity") * d).alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price") * d + F.coalesce(F.col("fees"), F.lit(0.0))).alias("net_cost"),
    ).where(F.col("quantity") != 0)
    names = portfolios.select("portfolio_id", F.col("name").alias("portfolio"))
    return agg.join(names, "portfolio_id", "inner").select("portfolio_id", "portfolio", "ticker",
                                                           "quantity", "net_cost")


def calendar_dimension(dates: DataFrame, holidays=FIXED_HOLIDAYS) -> DataFrame:
    """One row per day from the least to the greatest date of ``dates`` (column ``date``)."""
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date"))
    holiday = F.lit(False)
    for month, day in holidays:
        holiday = holiday | ((F.month("date") == month) & (F.dayofmonth("date") == day))
    dow = (F.dayofweek("date") - 1).cast("int")
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").cast("int").alias("quarter"),
        F.when(F.month("date") <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int").alias("half"),
        dow.alias("day_of_week"),
        (dow.between(1, 5) & ~holiday).alias("is_business_day"),
        holiday.alias("is_holiday"),
    )


def _dimension(values: DataFrame, column: str, id_name: str) -> DataFrame:
    """Distinct values with a surrogate key: a 64-bit hash of the value.

    Hash keys need no global numbering, so building a dimension is one
    distinct and never a single-task sort.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.withColumn(id_name, F.xxhash64(F.col(column)))


def canonical_country(c):
    low = F.lower(F.trim(c))
    return (F.when(low.isin(*BRAZIL_NAMES), F.lit(COUNTRY_BRAZIL))
            .when(low.isin(*US_NAMES), F.lit(COUNTRY_US)))


def asset_snowflake(assets: DataFrame, macro_of: DataFrame | None = None) -> dict[str, DataFrame]:
    """Dimensions and the asset fact derived from a flat catalog with one row per ticker.

    ``macro_of`` (sector, macro_sector) groups the sectors, one row each; without it
    no sector has a macro sector.
    """
    a = assets.withColumn("_country", canonical_country(F.col("country")))
    categories = _dimension(a.select(F.col("type").alias("name")), "name", "asset_category_id")
    statuses = a.sparkSession.createDataFrame([(1, "active", 1)], "asset_status_id bigint, name string, is_tradable int")
    if macro_of is None:
        macro_of = a.sparkSession.createDataFrame([], "sector string, macro_sector string")
    macro_sectors = _dimension(macro_of.select(F.col("macro_sector").alias("name")), "name", "macro_sector_id")
    macro_ids = macro_of.join(macro_sectors.withColumnRenamed("name", "macro_sector"), "macro_sector")
    sectors = (_dimension(a.select(F.col("sector").alias("name")), "name", "sector_id")
               .join(macro_ids.select(F.col("sector").alias("name"), "macro_sector_id"), "name", "left"))
    countries = _dimension(a.select(F.col("_country").alias("name")), "name", "country_id")
    currencies = _dimension(a.select(F.col("currency").alias("code")), "code", "currency_id")
    # Each exchange's country and currency: the most common among its listings, then the first by name.
    ex = (a.where(F.col("exchange").isNotNull())
          .groupBy("exchange").agg(F.mode("_country", True).alias("country"), F.mode("currency", True).alias("currency")))
    exchanges = (_dimension(a.select(F.col("exchange").alias("name")), "name", "exchange_id")
                 .join(ex.withColumnRenamed("exchange", "name"), "name", "left")
                 .join(countries.withColumnRenamed("name", "country"), "country", "left")
                 .join(currencies.withColumnRenamed("code", "currency"), "currency", "left")
                 .select("exchange_id", "name", "country_id", "currency_id"))
    issuers = _dimension(a.select(F.trim(F.col("name")).alias("legal_name")), "legal_name", "issuer_id")
    segments = _dimension(a.where(F.col("type") == REIT_TYPE).select(F.col("sector").alias("name")),
                          "name", "reit_segment_id")
    fact = (a.join(categories.withColumnRenamed("name", "type"), "type", "left")
            .withColumn("asset_status_id", F.lit(1).cast("bigint"))
            .join(sectors.select(F.col("name").alias("sector"), "sector_id"), "sector", "left")
            .join(exchanges.select(F.col("name").alias("exchange"), "exchange_id"), "exchange", "left")
            .withColumn("legal_name", F.trim(F.col("name")))
            .join(issuers, "legal_name", "left")
            .join(segments.select(F.col("name").alias("sector"), "reit_segment_id"),
                  "sector", "left")
            .withColumn("reit_segment_id", F.when(F.col("type") == REIT_TYPE, F.col("reit_segment_id")))
            .select("ticker", "name", F.lit(None).cast("string").alias("isin"), "asset_category_id",
                    "asset_status_id", "sector_id", "exchange_id", "issuer_id", "reit_segment_id"))
    return {"assets": fact, "asset_categories": categories, "asset_statuses": statuses,
            "sectors": sectors, "macro_sectors": macro_sectors, "exchanges": exchanges,
            "countries": countries, "currencies": currencies, "issuers": issuers,
            "reit_segments": segments}


def assets_full(w: dict[str, DataFrame]) -> DataFrame:
    """Each asset with the names of its category, status, sector, macro sector,
    exchange, exchange country and currency, issuer and fund segment.

    Inner joins to category and status, left joins to the rest. Spark broadcasts
    the dimensions that are small enough.
    """
    return (w["assets"].alias("a")
            .join(w["asset_categories"].alias("ac"), F.col("ac.asset_category_id") == F.col("a.asset_category_id"))
            .join(w["asset_statuses"].alias("st"), F.col("st.asset_status_id") == F.col("a.asset_status_id"))
            .join(w["sectors"].alias("s"), F.col("s.sector_id") == F.col("a.sector_id"), "left")
            .join(w["macro_sectors"].alias("ms"), F.col("ms.macro_sector_id") == F.col("s.macro_sector_id"), "left")
            .join(w["exchanges"].alias("e"), F.col("e.exchange_id") == F.col("a.exchange_id"), "left")
            .join(w["countries"].alias("c"), F.col("c.country_id") == F.col("e.country_id"), "left")
            .join(w["currencies"].alias("cur"), F.col("cur.currency_id") == F.col("e.currency_id"), "left")
            .join(w["issuers"].alias("i"), F.col("i.issuer_id") == F.col("a.issuer_id"), "left")
            .join(w["reit_segments"].alias("rs"), F.col("rs.reit_segment_id") == F.col("a.reit_segment_id"), "left")
            .select(F.col("a.ticker").alias("ticker"), F.col("a.name").alias("asset_name"),
                    F.col("a.isin").alias("isin"), F.col("ac.name").alias("category"),
                    F.col("st.name").alias("status"), F.col("s.name").alias("sector"),
                    F.col("ms.name").alias("macro_sector"), F.col("e.name").alias("exchange"),
                    F.col("c.name").alias("exchange_country"), F.col("cur.code").alias("currency"),
                    F.col("i.legal_name").alias("issuer"), F.col("rs.name").alias("reit_segment")))


def assets_flat(full: DataFrame) -> DataFrame:
    """The legacy flat asset view projected from the full view."""
    return full.select("ticker", F.col("asset_name").alias("name"), F.col("category").alias("type"),
                       F.col("exchange_country").alias("country"), "currency", "sector", "exchange")


def bi_dataset(panel: DataFrame, assets_dim: DataFrame) -> DataFrame:
    """Daily prices with asset name, sector and country (left join; absent assets give nulls)."""
    dim = assets_dim.select("ticker", F.col("name").alias("asset_name"), "sector", "country")
    return panel.join(dim, "ticker", "left").select("date", "ticker", "price", "asset_name", "sector", "country")
