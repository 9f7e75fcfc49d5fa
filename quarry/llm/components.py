"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _hang(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node, then the smaller ones, on the smallest of them.

    Each step keeps the components and brings them closer to stars around their
    smallest node. Rows are (node, low) with node > low.
    """
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    larger = (both.join(least, "node").where("low > node")
              .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
    least = larger.groupBy("node").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "node")
    return (smaller.select("node", F.col("least").alias("low"))
            .union(smaller.where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low")))
            .distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("end")).select("end.*")
    loose = ends.groupBy("id").agg((F.sum("hangs") + F.max("holds") > 1).alias("loose"))
    return not loose.agg(F.max("loose")).first()[0]


def connected(links: DataFrame) -> DataFrame:
    """(id, label) for every node of links (a, b), where label is the smallest id reachable.

    The label of the smallest node itself is not listed. The number of steps
    grows with the logarithm of the longest path; each is written to the
    checkpoint folder.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    while not _settled(now):
        now = materialize(_hang(now))
    return now.select(F.col("node").alias("id"), F.col("low").alias("label"))
