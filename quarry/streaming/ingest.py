"""Incremental ingestion with Structured Streaming.

Arriving rows are appended to a log and never changed. A ledger beside it says, for
every micro-batch, how many rows of each load batch arrived and how many break the
rules. Readers take the rows of load batches without any violation, and of those the
latest per key. So a load batch that turns bad with a later file disappears as a
whole, and a correction replaces what it corrects in whatever order both arrive.

A micro-batch counts once its line in the ledger is written, which is the last step.
One that was stopped before leaves files that nobody reads, and is written again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import iso_date
from ..sources import versions
from ..sources.sinks import path_exists
from ..sources.tables import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """What arrives, how rows form load batches, and which row of a key is the latest."""

    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    latest_by: tuple[str, ...]
    value: str
    hourly: bool = False

    def load_batch(self) -> Column:
        """The number of the load batch: its id, or the UTC hour in which it was loaded."""
        return F.floor(F.unix_micros("loaded_at") / F.lit(3_600_000_000)) if self.hourly else F.col("batch_id")

    def log_schema(self) -> T.StructType:
        kinds = {field.name: field.dataType for field in SCHEMAS[self.table]} | {"date": T.DateType()}
        return T.StructType([T.StructField(c, kinds[c]) for c in self.columns] + [
            T.StructField("_batch", T.LongType()), T.StructField("_epoch", T.StringType()), T.StructField("_month", T.StringType())])


QUOTES = Feed("quotes", ("ticker", "date", "open", "high", "low", "close", "volume", "batch_id", "loaded_at"),
              ("ticker", "date"), ("batch_id", "loaded_at"), "close")
INDICATORS = Feed("indicators", ("code", "date", "value", "loaded_at"), ("code", "date"), ("loaded_at",), "value", hourly=True)

LEDGER = "_batch long, rows long, violations long, _epoch string"


def append(rows: DataFrame, feed: Feed, target: str, epoch: str) -> None:
    """Add arrived rows to the log of ``target`` as ``epoch``; doing it again changes nothing.

    A row breaks the rules if its value is null, its date is no ISO date, or it has no load batch.
    """
    spark = rows.sparkSession
    ledger, log = f"{target}/ledger/_epoch={epoch}", f"{target}/arrivals/_epoch={epoch}"
    if path_exists(spark, f"{ledger}/_SUCCESS"):
        return
    dated = rows.withColumn("date", iso_date(F.col("date"))).withColumn("_batch", feed.load_batch().cast("long"))
    (dated.select(*feed.columns, "_batch", F.date_format("date", "yyyy-MM").alias("_month"))
     .write.mode("overwrite").partitionBy("_month").parquet(log))
    written = spark.read.schema(feed.log_schema()).parquet(log)
    broken = F.col(feed.value).isNull() | F.col("date").isNull() | F.col("_batch").isNull()
    (written.groupBy("_batch").agg(F.count("*").alias("rows"), F.count_if(broken).alias("violations"))
     .coalesce(1).write.mode("overwrite").parquet(ledger))


def _ledger(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, f"{target}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{target}/ledger")


def held_back(spark: SparkSession, target: str) -> DataFrame:
    """The load batches that are not published, with their numbers of rows and violations."""
    return (_ledger(spark, target).groupBy(F.col("_batch").alias("batch"))
            .agg(F.sum("rows").alias("rows"), F.sum("violations").alias("violations")).where("violations > 0"))


def read_published(spark: SparkSession, target: str, feed: Feed) -> DataFrame:
    """The latest row per key from all load batches without a violation.

    Filters on the keys reach the log, whose files are split by month.
    """
    entries = _ledger(spark, target)
    if not path_exists(spark, f"{target}/arrivals"):
        return spark.createDataFrame([], feed.log_schema()).select(*feed.columns)
    good = entries.groupBy("_batch").agg(F.sum("violations").alias("all")).where(F.col("all") == 0)
    counted = entries.join(good, "_batch", "left_semi").select("_batch", "_epoch")
    rest = [c for c in feed.columns if c not in feed.keys and c not in feed.latest_by]
    return (spark.read.schema(feed.log_schema()).parquet(f"{target}/arrivals")
            .join(counted, ["_batch", "_epoch"], "left_semi")
            .groupBy(*feed.keys).agg(F.max(F.struct(*feed.latest_by, *rest)).alias("latest"))
            .select(*[c if c in feed.keys else F.col(f"latest.{c}") for c in feed.columns]))


def _stream(spark: SparkSession, table: str, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, once: bool):
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 hour")).start()
    if once:
        query.awaitTermination()
    return query


def _ingest(spark: SparkSession, feed: Feed, source: str, target: str, checkpoint: str, once: bool, files_per_batch: int | None):
    def handle(batch: DataFrame, number: int) -> None:
        # The numbers start anew with every checkpoint; its id tells them apart.
        stream_id = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        append(batch, feed, target, f"{stream_id}-{number}")

    return _start(_stream(spark, feed.table, source, files_per_batch).writeStream.foreachBatch(handle)
                  .option("checkpointLocation", checkpoint), once)


def stream_quotes(spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True,
                  files_per_batch: int | None = 1):
    """Ingest arriving quote files into ``target``; read it with ``read_published(..., QUOTES)``.

    A load batch (one ``batch_id``) is bad when a row has a null close or a
    date that is not a valid ISO date; :func:`held_back` lists the bad ones. Per
    (ticker, date) the row with the greatest (batch_id, loaded_at) wins.
    ``once`` processes what is available and stops; otherwise it runs hourly.
    """
    return _ingest(spark, QUOTES, source, target, checkpoint, once, files_per_batch)


def stream_indicators(spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True,
                      files_per_batch: int | None = 1):
    """Ingest arriving indicator files; a load batch is the rows loaded in one UTC hour.

    A batch with a null value or an invalid ISO date is held back. Per
    (code, date) the row with the latest ``loaded_at`` wins.
    """
    return _ingest(spark, INDICATORS, source, target, checkpoint, once, files_per_batch)


def stream_latest_prices(spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True,
                         files_per_batch: int | None = 1):
    """Keep the last quote date and last known close of every ticker current.

    A streaming aggregation per ticker keeps its state in the checkpoint. Each
    trigger publishes the whole table ``latest_prices`` under ``target`` (see
    :mod:`quarry.sources.versions`), so readers always find a complete one.
    """
    quotes = _stream(spark, "quotes", source, files_per_batch).select(
        "ticker", iso_date(F.col("date")).alias("date"), "close", "loaded_at")
    best = F.when(F.col("close").isNotNull() & F.col("date").isNotNull(),
                  F.struct(F.col("date"), F.col("loaded_at"), F.col("close")))
    state = quotes.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.max("date").alias("date"), F.max(best).alias("_best"))

    def publish(batch: DataFrame, number: int) -> None:
        versions.publish({"latest_prices": batch.select("ticker", "date", F.col("_best.close").alias("close"))}, target)

    return _start(state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint), once)
