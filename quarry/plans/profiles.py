"""Profiling and chart-data jobs over warehouse tables.

Each focused job profiles named columns of one or two tables; ``profile``
profiles every column of several tables at once. Numbers that only depend on
the column count are gathered on the driver and returned as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import profiling as pr
from ..operators import selection as sel
from ..operators import stats as st
from ..operators import timeseries as ts
from ..operators.profiling import PROFILE_SCHEMA
from ..sources.tables import read_table


def _tagged(spark, rows_by_table: list[tuple[str, list[tuple]]], schema: str) -> DataFrame:
    rows = [(t,) + r for t, part in rows_by_table for r in part]
    return spark.createDataFrame(rows, "table_name string, " + schema)


def profile_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present and missing values of every expenses column."""
    rows = pr.profile_missing(read_table(spark, base_dir, "expenses"))
    return spark.createDataFrame(rows, "column_name string, count bigint, missing bigint, missing_pct double")


def profile_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the trade measures and the expense amounts."""
    trades = pr.profile_numeric(read_table(spark, base_dir, "trades"), ["quantity", "unit_price", "fees"])
    amounts = pr.profile_numeric(read_table(spark, base_dir, "expenses"), ["amount"])
    return _tagged(spark, [("trades", trades), ("expenses", amounts)],
                   "column_name string, values bigint, mean double, median double, std double, "
                   "min double, max double, q1 double, q3 double")


def profile_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges of payout dates and expense dates."""
    pay = pr.profile_date(read_table(spark, base_dir, "payouts"), ["ex_date", "payment_date"])
    exp = pr.profile_date(read_table(spark, base_dir, "expenses"), ["spent_on"])
    return _tagged(spark, [("payouts", pay), ("expenses", exp)],
                   "column_name string, min timestamp_ntz, max timestamp_ntz, range_days bigint")


def profile_boolean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false counts of the paid words and the is_fixed 0/1 column."""
    rows = pr.profile_boolean(read_table(spark, base_dir, "expenses"), ["paid", "is_fixed"])
    return spark.createDataFrame(rows, "column_name string, true_count bigint, false_count bigint")


def profile_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count and top ten values of sheet and category."""
    rows = pr.profile_category(read_table(spark, base_dir, "expenses"), ["sheet", "category"])
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("distinct_count", T.LongType()),
        T.StructField("top_values", pr.TOP_TYPE)]))


def profile_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count and mean length of free-text columns."""
    exp = pr.profile_text(read_table(spark, base_dir, "expenses"), ["description", "workbook"])
    port = pr.profile_text(read_table(spark, base_dir, "portfolios"), ["description"])
    return _tagged(spark, [("expenses", exp), ("portfolios", port)],
                   "column_name string, distinct_count bigint, mean_length double")


def _flags(spark, base_dir, tables, counted=T.DataType):
    """The flags of every table; distinct values are counted in columns of the given types only."""
    frames = [(t, read_table(spark, base_dir, t)) for t in tables]
    return [(t, pr.column_flags(df, [f.name for f in df.schema.fields if isinstance(f.dataType, counted)])) for t, df in frames]


def flag_cardinality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probable keys and almost constant columns of portfolios and trades."""
    parts = [(t, [(r[0], r[1], r[2], r[3], r[4]) for r in rows]) for t, rows in _flags(spark, base_dir, ["portfolios", "trades"])]
    return _tagged(spark, parts, "column_name string, count bigint, distinct bigint, "
                                 "probable_key boolean, almost_constant boolean")


def flag_binary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 flags among the numeric columns of expenses and trades."""
    parts = [(t, [(r[0], r[5]) for r in rows if r[5] is not None]) for t, rows in _flags(spark, base_dir, ["expenses", "trades"], counted=())]
    return _tagged(spark, parts, "column_name string, binary boolean")


def flag_identifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifier columns among the numeric columns of trades and expenses."""
    parts = [(t, [(r[0], r[6]) for r in rows if r[6] is not None]) for t, rows in _flags(spark, base_dir, ["trades", "expenses"], counted=pr.INTEGRAL)]
    return _tagged(spark, parts, "column_name string, identifier boolean")


def profile_job(spark: SparkSession, base_dir: str, tables=("expenses", "trades", "quotes")) -> DataFrame:
    """The full per-column profile of several tables."""
    per_table = pr.profile_tables([read_table(spark, base_dir, t) for t in tables])
    rows = [(t,) + r for t, part in zip(tables, per_table) for r in part]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False)] + PROFILE_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between the trade measures."""
    return st.correlation_matrix(read_table(spark, base_dir, "trades"))


def detect_trend_job(spark: SparkSession, base_dir: str, code: int = 1) -> DataFrame:
    """The trend of the exchange-rate series."""
    series = read_table(spark, base_dir, "indicators").where(F.col("code") == F.lit(code))
    return st.detect_trend(series, "date", "value")


def trend_per_ticker_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price trend of every ticker over the whole panel."""
    panel = ts.price_panel(read_table(spark, base_dir, "quotes"))
    points = panel.select("ticker", F.unix_date("date").cast("double").alias("x"), F.col("price").alias("y"))
    return st.trend(points, keys=("ticker",))


def histogram_job(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width distribution of payout amounts."""
    return st.histogram(read_table(spark, base_dir, "payouts"), "gross_amount", bins)


def category_counts_job(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The most frequent expense categories."""
    return st.category_counts(read_table(spark, base_dir, "expenses"), "category", top)


def boolean_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false counts of the paid column."""
    return st.boolean_counts(read_table(spark, base_dir, "expenses"), "paid")


def share_with_other_job(spark: SparkSession, base_dir: str, top: int = 6) -> DataFrame:
    """Shares of the six most traded tickers plus the rest."""
    return st.share_with_other(read_table(spark, base_dir, "trades"), "ticker", top)


def approx_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and distinct counts of trade columns."""
    return st.approx_profile(read_table(spark, base_dir, "trades"), ["quantity", "unit_price", "fees", "ticker"])


def top_values_job(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The largest single payouts."""
    out = sel.top_values(read_table(spark, base_dir, "payouts"), "ticker", "gross_amount", top)
    return out.select(F.col("rank").cast("int").alias("rank"), "ticker", "gross_amount")


def preview_job(spark: SparkSession, base_dir: str, rows: int = 50) -> DataFrame:
    """The first portfolios by id with the table's counts."""
    return sel.preview(read_table(spark, base_dir, "portfolios"), "portfolio_id", rows)


def time_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator values per series in time order, for charting."""
    return st.time_series(read_table(spark, base_dir, "indicators"), "date", "value", "code")
