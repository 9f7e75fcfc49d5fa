"""Ingestion and export jobs: payloads to warehouse rows, catalogs, and file exports.

Jobs that publish files write under a new folder of the shared working
directory and return what they wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingestion as ig
from ..operators import portfolio as pf
from ..operators import reshape as rs
from ..operators import selection as sel
from ..operators import warehouse as wh
from ..operators.timeseries import price_panel
from ..session import run_dir
from ..sources import sinks
from ..sources.connectors import fetch_json, sql_over_files
from ..sources.files import scan_csv
from ..sources.tables import read_table


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def extract_records_job(spark: SparkSession, base_dir: str, endpoint: str = "search",
                        path: str = "quotes") -> DataFrame:
    """Records at a path of the successful search payloads, with coded errors."""
    src = _responses(spark, base_dir).where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
    return rs.extract_records(src, path).select("request_id", "position", "record", "error_code", "detail")


def unpack_ohlcv(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    src = _responses(spark, base_dir).where((F.col("endpoint") == "chart") & (F.col("status") == 200))
    return rs.chart_bars(src.select("request_id", "subject", "body"))


def unpack_ohlcv_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Daily bars unpacked from every successful chart payload.

    Payloads without any are written to ``failures`` under ``target``, with ``error_code = no_result``.
    """
    bars, failures = unpack_ohlcv(spark, base_dir)
    sinks.write_parquet(failures, os.path.join(target or run_dir(spark, "ohlcv"), "failures"))
    return bars.select("request_id", "position", "subject", "date", "open", "high", "low", "close", "volume")


def fetch_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answer to every web request, from the recorded responses of its address."""
    return fetch_json(read_table(spark, base_dir, "web_requests"), recorded=read_table(spark, base_dir, "web_responses"))


def unpack_indicator_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed indicator rows from the successful rate-service payloads."""
    src = _responses(spark, base_dir).where((F.col("endpoint") == "sgs") & (F.col("status") == 200))
    return rs.rate_rows(src.select("request_id", "subject", "body")).select("request_id", "code", "date", "value")


def resolve_asset_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name and sector of every catalog ticker."""
    return rs.asset_labels(read_table(spark, base_dir, "assets"), _responses(spark, base_dir))


def normalize_constituents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index constituents as asset catalog rows."""
    return rs.normalize_constituents(read_table(spark, base_dir, "constituents"))


def filter_share_symbols_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary and preferred share symbols of the B3 catalog."""
    b3 = read_table(spark, base_dir, "assets").where(F.col("catalog") == "b3")
    return sel.filter_share_symbols(b3).select("symbol", F.col("position").cast("int").alias("position"))


def build_universe_job(spark: SparkSession, base_dir: str, catalogs=("b3", "sp500"),
                       limit: int | None = 500) -> DataFrame:
    """The download list: the chosen catalogs in priority order, cut to a limit."""
    return sel.build_universe(read_table(spark, base_dir, "assets"), catalogs, limit)


def ingest_market_data(spark: SparkSession, base_dir: str, target: str | None = None) -> dict:
    """Write decisions, loaded assets, their quotes and the rejects; return the tables and totals."""
    out = ig.load_with_rejects(read_table(spark, base_dir, "assets"), _responses(spark, base_dir))
    target = target or run_dir(spark, "ingest")
    written = {}
    for name in ("decisions", "assets", "quotes", "rejects"):
        path = os.path.join(target, name)
        sinks.write_parquet(out[name], path)
        written[name] = spark.read.parquet(path)
    totals = written["decisions"].groupBy("status").count().collect()
    written["totals"] = {r["status"]: r["count"] for r in totals}
    return written


def load_with_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded or rejected, with the reason, for every requested ticker; writes all outputs of the load."""
    return ingest_market_data(spark, base_dir)["decisions"]


def ingest_market_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes of the tickers the ingestion loaded, as written."""
    return ingest_market_data(spark, base_dir)["quotes"]


def sample_by_country_job(spark: SparkSession, base_dir: str, country: str = "EUA", count: int = 6) -> DataFrame:
    """Quote rows of a country's first tickers, written as one CSV and returned."""
    rows = sel.sample_by_country(read_table(spark, base_dir, "assets"), read_table(spark, base_dir, "quotes"),
                                 country, count)
    sinks.write_single_csv(rows, os.path.join(run_dir(spark, "sample"), "sample.csv"))
    return rows


def export_bi_dataset(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the BI dataset as ZSTD Parquet and return it as written."""
    panel = price_panel(read_table(spark, base_dir, "quotes"))
    data = wh.bi_dataset(panel, pf.asset_dimension(read_table(spark, base_dir, "assets")))
    target = target or os.path.join(run_dir(spark, "bi"), "prices.parquet")
    sinks.write_parquet(data, target, compression="zstd")
    return spark.read.parquet(target)


def export_bi_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_bi_dataset(spark, base_dir)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one UTF-8 CSV file and return it read back as text."""
    sinks.write_single_csv(df, path)
    return scan_csv(spark, path)


def export_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolios exported as one CSV file, read back."""
    path = os.path.join(run_dir(spark, "export"), "portfolios.csv")
    return export_csv(spark, read_table(spark, base_dir, "portfolios"), path)


def sql_over_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's parameterised scan of one indicator series."""
    return sql_over_files(spark, base_dir, "SELECT code, date, value FROM indicators WHERE code = :code",
                          {"code": 11})
