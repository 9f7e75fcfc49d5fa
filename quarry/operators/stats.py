"""Correlations, trends and the distributions behind charts.

Correlations use the regression aggregates, which see only rows where both
values are present and never divide by zero, so a constant column gives an
undefined (null) correlation rather than an error. Trends are least-squares
fits from the same aggregates, grouped or global. Distributions are grouped
counts with a bounded top-k; only one-row statistics are joined back.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import QuarryError
from ..functions.parsing import iso_date, parse_date
from .inference import q
from .inference import distinct_counts
from .profiling import INTEGRAL, as_boolean, column_stats, flags_from, present

TREND_FLAT_SLOPE = 1e-12
TREND_FLAT_SHARE = 0.001


def measure_columns(df: DataFrame, exclude_identifiers: bool = True) -> list[str]:
    """Natively numeric columns, without identifiers and 0/1 flags when asked.

    Exact distinct counts are only needed for integer columns that are not
    identifiers by name, so only those go through the distinct pass.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if not exclude_identifiers or not numeric:
        return numeric
    frame = df.select(*[q(c) for c in numeric])
    stats = column_stats(frame, {c: "flags" for c in numeric})
    named = {c for c in numeric if c.lower() == "id" or c.lower().endswith("_id")}
    integral = {f.name for f in frame.schema.fields if isinstance(f.dataType, INTEGRAL)}
    need = [c for c in numeric if c in integral and c not in named]
    distinct = distinct_counts(frame, need) if need else {}
    kept = []
    for f in frame.schema.fields:
        fl = flags_from(f.name, f.dataType, stats[f.name]["count"], distinct.get(f.name), stats[f.name])
        if not fl["binary"] and not fl["identifier"]:
            kept.append(f.name)
    return kept


def correlation_matrix(df: DataFrame, method: str = "pearson", exclude_identifiers: bool = True) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of measure columns.

    r is null when n < 2 or either side is constant over the shared rows.
    """
    if method != "pearson":
        raise QuarryError("unsupported_correlation", method=method)
    cols = measure_columns(df, exclude_identifiers)
    exprs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = present(df, a).cast("double"), present(df, b).cast("double")
            exprs += [F.regr_count(y, x).alias(f"n{i}_{j}"), F.regr_sxx(y, x).alias(f"xx{i}_{j}"),
                      F.regr_syy(y, x).alias(f"yy{i}_{j}"), F.regr_sxy(y, x).alias(f"xy{i}_{j}")]
    row = df.agg(*exprs).collect()[0].asDict() if exprs else {}
    rows = []
    for (i, a), (j, b) in product(enumerate(cols), enumerate(cols)):
        lo, hi = min(i, j), max(i, j)
        n = row[f"n{lo}_{hi}"]
        xx, yy, xy = row[f"xx{lo}_{hi}"], row[f"yy{lo}_{hi}"], row[f"xy{lo}_{hi}"]
        r = None
        if n is not None and n >= 2 and xx and yy and xx > 0 and yy > 0:
            r = 1.0 if i == j else xy / (xx * yy) ** 0.5
        rows.append((a, b, int(n or 0), r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def trend(points: DataFrame, keys: tuple[str, ...] = (), min_points: int = 3) -> DataFrame:
    """Least-squares slope per day, r² and direction of ``y`` over ``x`` (days), per group.

    Groups with fewer than ``min_points`` points are left out. Without
    variance on either axis slope and r² are 0. A trend is flat when the
    slope is negligible or moves the series by less than 0.1% of its mean
    absolute level over the observed span.
    """
    x, y = F.col("x"), F.col("y")
    agg = points.where(x.isNotNull() & y.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), (F.max(x) - F.min(x)).alias("span"), F.avg(F.abs(y)).alias("level"),
    ).where(F.col("points") >= min_points)
    varied = (F.col("sxx") > 0) & (F.col("syy") > 0)
    slope = F.when(varied, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    r2 = F.when(varied, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).otherwise(F.lit(0.0))
    out = agg.select(*keys, "points", slope.alias("slope"), r2.alias("r_squared"), "span", "level")
    flat = ((F.abs(F.col("slope")) <= TREND_FLAT_SLOPE)
            | (F.abs(F.col("slope")) * F.col("span") <= F.lit(TREND_FLAT_SHARE) * F.col("level")))
    direction = (F.when(flat, F.lit("flat")).when(F.col("slope") > 0, F.lit("rising"))
                 .otherwise(F.lit("falling")))
    return out.select(*keys, direction.alias("direction"), "slope", "r_squared", "points")


def day_number(c: Column, data_type) -> Column:
    """Dates and timestamps as (fractional) days since the epoch; text is ISO."""
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c).cast("double") / F.lit(86400e6)
    if isinstance(data_type, T.TimestampNTZType):
        seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
        return F.unix_date(c.cast("date")).cast("double") + seconds.cast("double") / F.lit(86400.0)
    return F.unix_date(iso_date(c.cast("string"))).cast("double")


def detect_trend(df: DataFrame, date_column: str, value_column: str) -> DataFrame:
    """The trend of one series; fewer than 3 points is an error."""
    x = day_number(q(date_column), df.schema[date_column].dataType)
    out = trend(df.select(F.lit(value_column).alias("column_name"),
                          x.alias("x"), q(value_column).cast("double").alias("y")),
                keys=("column_name",), min_points=1)
    rows = out.collect()
    if not rows or rows[0]["points"] < 3:
        raise QuarryError("trend_too_few_points", points=rows[0]["points"] if rows else 0)
    return df.sparkSession.createDataFrame(rows, out.schema)


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max (the last closed); every bin listed, 0 when empty."""
    x = present(df, column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lim = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")) \
              .where(F.col("n") > 0) \
              .withColumn("nb", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))) \
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
    lim = F.broadcast(lim)
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + F.lit(1)
    bucket = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.least(raw, F.col("nb")))
    counts = vals.crossJoin(lim).select(bucket.alias("bin")).groupBy("bin").count()
    grid = lim.select(F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"), "lo", "w")
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    v = present(df, column).cast("string")
    return df.select(v.alias("value")).where(F.col("value").isNotNull()).groupBy("value").count()


def category_counts(df: DataFrame, column: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent values (ties to the lower value) and the distinct total."""
    counts = value_counts(df, column)
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_total"))
    head = counts.orderBy(F.col("count").desc(), F.col("value")).limit(top)
    return head.crossJoin(F.broadcast(distinct)).select("value", "count", "distinct_total")


def boolean_counts(df: DataFrame, column: str) -> DataFrame:
    """Exactly two rows, true and false, with their counts (0 when absent)."""
    b = as_boolean(df, column)
    one = df.agg(F.count_if(b).alias("t"), F.count_if(~b).alias("f"))
    return one.select(F.explode(F.array(
        F.struct(F.lit(True).alias("value"), F.col("t").alias("count")),
        F.struct(F.lit(False).alias("value"), F.col("f").alias("count")),
    )).alias("r")).select("r.value", "r.count")


def share_with_other(df: DataFrame, column: str, top: int = 6) -> DataFrame:
    """The ``top`` most frequent values plus one ``other`` row for the rest, if any."""
    counts = value_counts(df, column)
    head = counts.orderBy(F.col("count").desc(), F.col("value")).limit(top)
    whole = counts.agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("distinct"))
    kept = head.agg(F.sum("count").alias("kept"))
    other = (whole.crossJoin(kept).where(F.col("distinct") > top)
             .select(F.lit("other").alias("value"), (F.col("total") - F.col("kept")).alias("count"),
                     F.lit(True).alias("is_other")))
    return head.withColumn("is_other", F.lit(False)).unionByName(other)


def approx_profile(df: DataFrame, columns: list[str], accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Exact count, min, max and mean; approximate quartiles and distinct counts.

    Quartiles come from ``percentile_approx`` (rank error at most n/accuracy)
    and distinct counts from HyperLogLog++ with relative error ``rsd``; both
    run in bounded memory however large the table.
    """
    exprs = []
    numeric = {}
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        numeric[c] = isinstance(dt, T.NumericType)
        x = present(df, c)
        exprs += [F.count(x).alias(f"n{i}"), F.approx_count_distinct(x, rsd).alias(f"d{i}")]
        if numeric[c]:
            xd = x.cast("double")
            exprs += [F.min(xd).alias(f"lo{i}"), F.max(xd).alias(f"hi{i}"), F.avg(xd).alias(f"m{i}"),
                      F.percentile_approx(xd, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    row = df.agg(*exprs).collect()[0].asDict()
    rows = []
    for i, c in enumerate(columns):
        if numeric[c]:
            qs = row[f"q{i}"] or [None, None, None]
            rows.append((c, row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], row[f"m{i}"], qs[0], qs[1], qs[2],
                         row[f"d{i}"]))
        else:
            rows.append((c, row[f"n{i}"], None, None, None, None, None, None, row[f"d{i}"]))
    schema = ("column_name string, count bigint, min double, max double, mean double, q1 double, "
              "median double, q3 double, approx_distinct bigint")
    return df.sparkSession.createDataFrame(rows, schema)


def time_series(df: DataFrame, date_column: str, value_column: str, group_column: str | None = None) -> DataFrame:
    """Rows ordered by group and time, text dates read with the one elected format.

    Rows with an unreadable date, or a null value or group, are dropped;
    nothing is aggregated or resampled. When no candidate format reads any
    date the job fails with ``time_series_unreadable_dates``.
    """
    from .inference import elect_date_format
    dt = df.schema[date_column].dataType
    if isinstance(dt, T.StringType):
        fmt = elect_date_format(df, date_column)[0]
        if fmt is None:
            raise QuarryError("time_series_unreadable_dates", column=date_column)
        when = parse_date(q(date_column), fmt)
    else:
        when = q(date_column).cast("timestamp_ntz")
    keys = [q(group_column).alias(group_column)] if group_column else []
    out = df.select(*keys, when.alias("date"), q(value_column).cast("double").alias(value_column))
    kept = out.where(F.col("date").isNotNull() & F.col(value_column).isNotNull()
                     & (F.col(group_column).isNotNull() if group_column else F.lit(True)))
    return kept.orderBy(*([group_column] if group_column else []), "date")
