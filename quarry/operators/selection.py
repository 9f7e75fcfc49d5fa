"""Filters, searches, listings and top-k selections over tables.

Filters on a dimension become semi joins against the set of kept keys, so
the fact table is scanned once and never duplicated by repeated dimension
rows. Every top-k is ``orderBy().limit()``, which Spark plans as a
distributed partial top-k, with ties broken by a label so results are stable.
Positions over a whole table come from ``number_rows``, which numbers
range partitions in parallel instead of sending every row to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SHARE_SYMBOL = r"^[A-Z]{4}[3456]$"


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """``df`` with the 1-based position of every row in ``order``, numbered in parallel.

    Rows are range-partitioned on ``order`` and stored once; each partition
    numbers its own rows and a table of per-partition counts (one row per
    partition) gives each partition its offset. No task holds more than its
    range. ``order`` should be a total order for repeatable positions.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, 1)
    ranged = materialize(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id()))
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    table = spark.createDataFrame(offsets, "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(table), "_part")
            .withColumn(name, F.row_number().over(w) + F.col("_offset"))
            .drop("_part", "_offset"))


def filter_by_attributes(panel: DataFrame, assets: DataFrame, countries=(), sectors=()) -> DataFrame:
    """Panel rows of tickers with some asset row in ``countries`` and ``sectors``.

    An empty list does not filter on that attribute; both empty keep every
    panel row, including tickers absent from the catalog. Matching is exact.
    """
    countries, sectors = list(countries), list(sectors)
    if not countries and not sectors:
        return panel
    cond = F.lit(True)
    if countries:
        cond = cond & F.col("country").isin(*countries)
    if sectors:
        cond = cond & F.col("sector").isin(*sectors)
    kept = assets.where(cond).select("ticker").distinct()
    return panel.join(kept, "ticker", "left_semi")


def search_assets(panel: DataFrame, assets: DataFrame, query: str) -> DataFrame:
    """Panel rows whose ticker, or any catalog sector of it, contains ``query`` ignoring case.

    A literal substring test; the empty query keeps every row.
    """
    q = F.lit(query.lower())
    by_sector = (assets.where(F.lower(F.col("sector")).contains(q))
                 .select("ticker").distinct().withColumn("_hit", F.lit(True)))
    return (panel.join(by_sector, "ticker", "left")
            .where(F.lower(F.col("ticker")).contains(q) | F.col("_hit").isNotNull())
            .drop("_hit"))


def facet_values(assets: DataFrame, facets=("country", "sector")) -> DataFrame:
    """Sorted distinct non-null values of each facet column, positioned from 1."""
    longs = None
    for name in facets:
        part = assets.select(F.lit(name).alias("facet"), F.col(name).cast("string").alias("value"))
        longs = part if longs is None else longs.unionByName(part)
    distinct = longs.where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col("facet"), F.col("value")], "_global")
    first = numbered.groupBy("facet").agg(F.min("_global").alias("_first"))
    return (numbered.join(F.broadcast(first), "facet")
            .select("facet", "value", (F.col("_global") - F.col("_first") + 1).alias("position")))


def filter_share_symbols(tickers: DataFrame, column: str = "ticker") -> DataFrame:
    """Distinct ordinary and preferred share symbols (four letters and 3-6), ``.SA`` removed."""
    sym = F.regexp_replace(F.col(column), r"\.SA$", "")
    kept = tickers.select(sym.alias("symbol")).where(F.col("symbol").rlike(SHARE_SYMBOL)).distinct()
    return number_rows(kept, [F.col("symbol")])


def build_universe(assets: DataFrame, catalogs=("b3", "sp500"), limit: int | None = None) -> DataFrame:
    """Rows of the chosen catalogs in priority order, then catalog position; optionally the first ``limit``.

    No deduplication: a ticker listed by two chosen catalogs appears twice.
    The numbering is a global order, which a range-partitioned sort provides.
    """
    catalogs = list(catalogs)
    prio = F.lit(len(catalogs))
    for i, name in reversed(list(enumerate(catalogs))):
        prio = F.when(F.col("catalog") == F.lit(name), F.lit(i)).otherwise(prio)
    rows = assets.where(F.col("catalog").isin(*catalogs)).withColumn("_prio", prio)
    order = [F.col("_prio"), F.col("catalog_position"), F.col("ticker"), F.col("name"), F.col("sector")]
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
        numbered = rows.withColumn("order", F.row_number().over(Window.orderBy(*order)))
    else:
        numbered = number_rows(rows, order, "order")
    return numbered.select(F.col("order").cast("bigint").alias("order"),
                           "catalog", "catalog_position", "ticker", "name", "sector")


def top_values(df: DataFrame, label: str, value: str, top: int = 20) -> DataFrame:
    """The ``top`` rows with the greatest ``value``, ties to the lower label; no aggregation."""
    rows = df.select(label, value).dropna(subset=[label, value])
    order = [F.col(value).desc(), F.col(label).asc()]
    picked = rows.orderBy(*order).limit(top)
    return picked.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), label, value)


def preview(df: DataFrame, key: str, rows: int = 50) -> DataFrame:
    """The first ``rows`` rows in ``key`` order, each carrying the table's row and column counts."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"))
    head = df.orderBy(F.col(key)).limit(rows)
    return (head.crossJoin(F.broadcast(counts))
            .withColumn("column_count", F.lit(len(df.columns)).cast("int")))


def sample_by_country(assets: DataFrame, quotes: DataFrame, country: str = "EUA", count: int = 6,
                      columns=("ticker", "date", "open", "high", "low", "close", "volume")) -> DataFrame:
    """Every quote row of the ``count`` smallest tickers of ``country``, ordered by ticker and date."""
    chosen = (assets.where(F.col("country") == F.lit(country)).select("ticker").distinct()
              .orderBy("ticker").limit(count))
    return (quotes.join(F.broadcast(chosen), "ticker", "left_semi")
            .select(*columns).orderBy("ticker", "date"))
