"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import run_dir


class Workspace:
    """A folder for the intermediate tables of one run, removed when the run ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.tables = spark, run_dir(spark, name), 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def write(self, rows: DataFrame) -> DataFrame:
        """The same rows, read from Parquet, so that Spark knows their size and a lost executor repeats no work."""
        self.tables += 1
        return written(rows, f"{self.path}/{self.tables}")


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` after they were written to ``path``."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the union of its spans [low, high) as a sorted array ``spans`` of such structs."""
    order = Window.partitionBy(*keys).orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.when(F.col("low") <= reach, 0).otherwise(1))
    islands = apart.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy(*keys, "island").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans")))
