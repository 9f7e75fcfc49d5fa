"""Exact quantiles by selection over counts.

Values are never sorted or sent over the network. Each pass counts them in the
buckets of the intervals that hold the wanted ranks, with map-side combine, and
keeps the smallest and the largest value of each bucket. The buckets with a wanted
rank are the intervals of the next pass, until each holds one value. The first pass
splits by magnitude, so extreme values don't cost further passes; two or three are
usual. Quantiles use linear interpolation between order statistics at position
p × (n − 1), counting from 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of the first pass for each doubling of a value.
PER_DOUBLING = 64

#: Equally wide buckets of an interval in every later pass.
PER_INTERVAL = 4096


def _magnitude(x: Column) -> Column:
    """A bucket number that never falls as ``x`` grows; infinite values and NaN have their own."""
    size = F.abs(x)
    # The smallest positive double is 2^-1074, so the shift keeps every number above 0.
    bucket = (F.when(size == 0, 0).when(size == math.inf, 3000 * PER_DOUBLING)
              .otherwise(F.floor(F.log2(size) * PER_DOUBLING) + 1100 * PER_DOUBLING))
    return F.when(F.isnan(x), 4000 * PER_DOUBLING).when(x < 0, -bucket).otherwise(bucket).cast("long")


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """The two ranks around the quantile ``p`` of ``n`` values, and how far it lies between them."""
    at = p * (n - 1)
    return math.floor(at), math.ceil(at), at - math.floor(at)


def exact_quantiles(values: DataFrame, probs=(0.25, 0.5, 0.75), key: str = "k", x: str = "x", w: str | None = None) -> dict:
    """``{group: [quantile per prob]}`` of column ``x`` per ``key``, weighted by ``w`` if given.

    Null values are ignored; a group without values is absent. Each pass reads
    ``values`` again. What reaches the driver is two rows per group and prob at most.
    """
    rows = values.where(F.col(x).isNotNull()).select(
        F.col(key).alias("_k"), F.col(x).cast("double").alias("_x"), (F.col(w) if w else F.lit(1)).cast("long").alias("_w"))
    kind = dict(rows.dtypes)["_k"]
    group, interval = Window.partitionBy("_k"), Window.partitionBy("_k", "_before")
    position = lambda p: F.lit(float(p)) * (F.col("_size") - 1)
    wanted = F.array(*[rank(position(p)) for p in probs for rank in (F.floor, F.ceil)])

    split = rows.select("_k", "_x", "_w", F.lit(0).cast("long").alias("_before"), _magnitude(F.col("_x")).alias("_bucket"))
    size = F.sum("_n").over(group)
    sizes, found = {}, {}
    while True:
        counts = split.groupBy("_k", "_before", "_bucket", *(["_size"] if sizes else [])).agg(
            F.sum("_w").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
        if not sizes:
            counts = counts.withColumn("_size", size)
        end = F.col("_before") + F.sum("_n").over(interval.orderBy("_bucket"))
        hits = (counts.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_n"))
                .where(F.exists(wanted, lambda r: (r >= F.col("_start")) & (r < F.col("_end"))))
                .select("_k", "_size", "_start", "_end", "_low", "_high", (F.col("_low") == F.col("_high")).alias("_one")).collect())
        wide = []
        for r in hits:
            sizes[r["_k"]] = r["_size"]
            if r["_one"]:
                found.setdefault(r["_k"], []).append((r["_start"], r["_end"], r["_low"]))
            else:
                wide.append((r["_k"], r["_size"], r["_start"], r["_low"], r["_high"]))
        if not wide:
            break
        within = rows.sparkSession.createDataFrame(wide, f"_k {kind}, _size long, _before long, _low double, _high double")
        share = (F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        split = (rows.join(F.broadcast(within), "_k").where("_x BETWEEN _low AND _high")
                 .select("_k", "_size", "_before", "_x", "_w",
                         F.least(F.floor(share * PER_INTERVAL), F.lit(PER_INTERVAL - 1)).alias("_bucket")))

    def value(k, rank: int) -> float:
        return next(x for start, end, x in found[k] if start <= rank < end)

    out = {}
    for k, n in sizes.items():
        ranks = [_ranks(n, p) for p in probs]
        out[k] = [value(k, low) if low == high or value(k, low) == value(k, high)
                  else value(k, low) * (1 - part) + value(k, high) * part for low, high, part in ranks]
    return out
