"""Price panels, benchmark rates and per-ticker time-series windows.

Raw quotes arrive with copies, late rows and re-sent corrections. The panel
keeps one price per (ticker, date): the latest delivery wins. The reduction is
a hash aggregate with map-side combine, so copies of a hot ticker collapse
before the shuffle. Everything after it works on the deduplicated panel, whose
size per ticker is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType, TimestampNTZType

from ..errors import QuarryError
from ..functions.parsing import iso_date, parse_date, parse_number


def _as_date(c: Column, data_type, date_format: str | None) -> Column:
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return c.cast("date")
    if date_format is None:
        return iso_date(c.cast("string"))
    return parse_date(c, date_format).cast("date")


def _as_number(c: Column, data_type) -> Column:
    if isinstance(data_type, NumericType):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return parse_number(c.cast("string"))


def _latest(value: str, keys: int) -> Column:
    """The value of the latest delivery.

    With one arrival column this is ``max_by``, whose buffer is fixed-width,
    so Spark plans a hash aggregate with map-side combine. Rows tied on the
    arrival key are copies of each other, so any of them gives the value.
    Several arrival columns are compared as a struct, with the value itself
    breaking ties.
    """
    if keys == 1:
        return F.max_by(F.col(value), F.col("_arrival0"))
    return F.max(F.struct(*[F.col(f"_arrival{i}") for i in range(keys)], F.col(value)))[value]


def price_rows(frame: DataFrame, ticker_column: str = "ticker", date_column: str = "date",
               price_column: str = "close", arrival: tuple[str, ...] = ("loaded_at",),
               date_format: str | None = None) -> DataFrame:
    """Readable price rows before deduplication: ticker, date, price and arrival keys."""
    for name in (ticker_column, date_column, price_column, *arrival):
        if name not in frame.columns:
            raise QuarryError("ranking_missing_column", column=name)
    types = {f.name: f.dataType for f in frame.schema.fields}
    price = _as_number(F.col(price_column), types[price_column])
    # Null tests on the raw columns reach the Parquet scan as pushed filters.
    raw = frame.where(F.col(ticker_column).isNotNull() & F.col(date_column).isNotNull()
                      & F.col(price_column).isNotNull())
    return raw.select(
        F.col(ticker_column).cast("string").alias("ticker"),
        _as_date(F.col(date_column), types[date_column], date_format).alias("date"),
        price.alias("price"),
        *[F.col(a).alias(f"_arrival{i}") for i, a in enumerate(arrival)],
    ).where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull())


def price_panel(frame: DataFrame, ticker_column: str = "ticker", date_column: str = "date",
                price_column: str = "close", arrival: tuple[str, ...] = ("loaded_at",),
                date_format: str | None = None) -> DataFrame:
    """One price per (ticker, date), taken from the latest delivery of that day.

    ``arrival`` names the columns that order deliveries (latest wins); the
    price itself breaks remaining ties, so the result is deterministic. Dates
    are ISO text unless ``date_format`` names another layout. Rows with a null
    or unreadable ticker, date or price are dropped.
    """
    rows = price_rows(frame, ticker_column, date_column, price_column, arrival, date_format)
    return rows.groupBy("ticker", "date").agg(_latest("price", len(arrival)).alias("price"))


def benchmark_series(frame: DataFrame, code: int | None = 11, code_column: str = "code",
                     date_column: str = "date", rate_column: str = "value",
                     per_cent: bool = True, arrival: tuple[str, ...] = ("loaded_at",),
                     date_format: str | None = None) -> DataFrame:
    """Daily benchmark rates as decimal fractions, latest revision of each day.

    Keeps the rows of series ``code`` (all rows when ``code`` is None), drops
    null rates and unreadable dates, and divides by 100 when ``per_cent``.
    Days without a row stay absent; nothing is filled.
    """
    for name in (date_column, rate_column, *arrival):
        if name not in frame.columns:
            raise QuarryError("ranking_missing_column", column=name)
    types = {f.name: f.dataType for f in frame.schema.fields}
    src = frame.where(F.col(date_column).isNotNull() & F.col(rate_column).isNotNull())
    if code is not None:
        src = src.where(F.col(code_column) == F.lit(code))
    rows = src.select(
        _as_date(F.col(date_column), types[date_column], date_format).alias("date"),
        _as_number(F.col(rate_column), types[rate_column]).alias("rate"),
        *[F.col(a).alias(f"_arrival{i}") for i, a in enumerate(arrival)],
    ).where(F.col("date").isNotNull() & F.col("rate").isNotNull())
    latest = _latest("rate", len(arrival))
    rate = latest / F.lit(100.0) if per_cent else latest
    return rows.groupBy("date").agg(rate.alias("rate"))


def filter_period(benchmark: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Benchmark days from ``start`` to ``end``, both inclusive (ISO dates)."""
    out = benchmark
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def ensure_rows(df: DataFrame, code: str) -> None:
    """Raise ``code`` when ``df`` has no row; stops at the first row found."""
    if df.isEmpty():
        raise QuarryError(code)


def pair_with_benchmark(panel: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each (ticker, date) price with the same day's rate; days missing from either side drop.

    The benchmark has at most one row per calendar day, so Spark broadcasts it
    when its bytes allow that.
    """
    return panel.join(benchmark.select("date", "rate"), "date", "inner").select("ticker", "date", "price", "rate")


def daily_returns(paired: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Simple and excess return of every paired day but each ticker's first.

    A day skipped for lack of a rate is bridged: the return spans from the
    previous paired day. A zero previous price gives null returns.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    out = paired.select(
        *keys, "date",
        F.lag("date").over(w).alias("previous_date"),
        "price", "rate",
        F.lag("price").over(w).alias("_prev"),
    ).where(F.col("previous_date").isNotNull())
    ret = F.try_divide(F.col("price"), F.col("_prev")) - F.lit(1.0)
    return out.select(*keys, "date", "previous_date", "price", "rate",
                      ret.alias("daily_return"),
                      (ret - F.col("rate")).alias("daily_excess"))


def latest_prices(quotes: DataFrame, arrival: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Per ticker: the greatest quote date, and the close of the greatest date with a close.

    Works on raw quotes: a day whose close is null still moves ``date``. The
    close comes from the price panel (latest delivery of each day) reduced
    with ``max_by`` over the date; both sides are hash aggregates with
    map-side combine, joined on one row per ticker.
    """
    last_day = (quotes.where(F.col("ticker").isNotNull())
                .groupBy("ticker").agg(F.max(iso_date(F.col("date"))).alias("date")))
    last_close = (price_panel(quotes, arrival=arrival)
                  .groupBy("ticker").agg(F.max_by("price", "date").alias("close")))
    return last_day.join(last_close, "ticker", "left").select("ticker", "date", "close")
