"""Column profiles: missing values, per-type statistics, frequencies and flags.

The full profile (``profile_rows``) unpivots every row into (column, value)
rows that are counted with map-side combine, numbers and times as stored and
other values as text. Detection, distinct counts, the most frequent values
and every statistic are computed from those weighted distinct values. The
focused profiles (numeric, date, boolean, category, text, flags) each run one grouped
aggregate over the unpivoted rows, with a fixed set of expressions however
many columns there are. Exact quantiles come from ``quantiles``.

Only results whose size grows with the number of columns reach the driver.
Nulls (and NaN) are never counted as values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import parse_boolean, parse_date, parse_number, trim_unicode
from .inference import Guess, _is_native, detect, elect_date_format, q
from .parallel import pinned
from .quantiles import exact_quantiles

TOP_VALUES = 10
KEY_RATIO = 0.95
CONSTANT_RATIO = 0.05
DENSE_RATIO = 0.9

TOP_TYPE = T.ArrayType(T.StructType([T.StructField("value", T.StringType()),
                                     T.StructField("count", T.LongType())]))


def _is_float(dt) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as null."""
    c = q(name)
    if _is_float(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def as_number(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, T.NumericType):
        return F.nanvl(q(name).cast("double"), F.lit(None).cast("double"))
    if isinstance(dt, T.BooleanType):
        return q(name).cast("double")
    return parse_number(q(name).cast("string"))


def as_boolean(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, T.BooleanType):
        return q(name)
    if isinstance(dt, T.NumericType):
        c = q(name).cast("double")
        return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
    return parse_boolean(q(name).cast("string"))


def as_text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(q(name))
    return present(df, name).cast("string")


def as_timestamp(df: DataFrame, name: str, date_format: str | None) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return q(name).cast("timestamp_ntz")
    if date_format is None:
        return F.lit(None).cast("timestamp_ntz")
    return parse_date(q(name), date_format)


# -- the frequency pass ------------------------------------------------------------

def frequencies(df: DataFrame, columns: list[str], top: int = TOP_VALUES) -> dict[str, dict]:
    """Exact distinct count and the ``top`` most frequent values of each column.

    Ties go to the lower value in code-point order. Returns
    ``{column: {"distinct": n, "top": [(value, count), ...]}}``.
    """
    if not columns:
        return {}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), as_text(df, c).alias("v")) for i, c in enumerate(columns)
    ])).alias("p")).select("p.k", "p.v").where(F.col("v").isNotNull())
    counts = pairs.groupBy("k", "v").count().persist()
    distinct = {r["k"]: r["n"] for r in counts.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = Window.partitionBy("k").orderBy(F.col("count").desc(), F.col("v"))
    best = (counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
            .select("k", "v", "count", "r").collect())
    counts.unpersist()
    tops: dict[int, list] = {}
    for r in sorted(best, key=lambda r: (r["k"], r["r"])):
        tops.setdefault(r["k"], []).append((r["v"], r["count"]))
    return {c: {"distinct": distinct.get(i, 0), "top": tops.get(i, [])} for i, c in enumerate(columns)}


# -- grouped statistics -------------------------------------------------------------

#: Types of whole numbers; only their columns can be dense identifiers.
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def column_stats(df: DataFrame, kinds: dict[str, str], formats: dict[str, str | None] | None = None,
                 flags: bool = True) -> dict[str, dict]:
    """Statistics of every column by its semantic type, from one grouped aggregate.

    ``kinds`` maps columns to numeric, date, boolean, category or text. Each
    row is unpivoted into one (column, value) row per profiled column, with
    the value already read as a number, timestamp, boolean or length, and a
    ``groupBy(column)`` computes every statistic with a fixed set of
    aggregate expressions.
    """
    formats = formats or {}
    null = {"x": T.DoubleType(), "ts": T.TimestampNTZType(), "b": T.BooleanType(),
            "ln": T.IntegerType(), "fx": T.DoubleType(), "fd": T.DecimalType(38, 0)}
    items, names = [], {}
    for i, f in enumerate(df.schema.fields):
        if f.name not in kinds:
            continue
        kind = kinds[f.name]
        names[i] = f.name
        v = {k: F.lit(None).cast(t) for k, t in null.items()}
        if kind == "numeric":
            v["x"] = as_number(df, f.name)
        elif kind == "date":
            v["ts"] = as_timestamp(df, f.name, formats.get(f.name))
        elif kind == "boolean":
            v["b"] = as_boolean(df, f.name)
        elif kind in ("category", "text"):
            v["ln"] = F.char_length(as_text(df, f.name))
        if flags and isinstance(f.dataType, T.NumericType):
            v["fx"] = F.nanvl(q(f.name).cast("double"), F.lit(None).cast("double"))
            if isinstance(f.dataType, INTEGRAL):
                v["fd"] = q(f.name).cast("decimal(38,0)")
        items.append(F.struct(F.lit(i).alias("k"), present(df, f.name).isNotNull().alias("has"),
                              *[v[k].alias(k) for k in null]))
    if not items:
        return {}
    long = df.select(F.explode(F.array(*items)).alias("p")).select("p.*")
    x, fx = F.col("x"), F.col("fx")
    rows = long.groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("has").alias("count"),
        F.count(x).alias("values"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.min("ts").alias("dmin"), F.max("ts").alias("dmax"),
        F.count_if("b").alias("true"), F.count_if(~F.col("b")).alias("false"),
        F.avg("ln").alias("mean_length"),
        F.bool_and(F.when(fx.isNotNull(), fx == F.floor(fx))).alias("whole"),
        F.bool_and(F.when(fx.isNotNull(), fx.isin(0.0, 1.0))).alias("zero_one"),
        F.min(fx).alias("fmin"), F.max(fx).alias("fmax"),
        F.min("fd").alias("imin"), F.max("fd").alias("imax"),
    ).collect()
    # A table without rows has no groups; its columns count nothing and measure null.
    counts = ("rows", "count", "values", "true", "false")
    measures = ("mean", "std", "min", "max", "dmin", "dmax", "mean_length", "whole", "zero_one", "fmin", "fmax", "imin", "imax")
    out = {name: dict.fromkeys(counts, 0) | dict.fromkeys(measures) for name in names.values()}
    out |= {names[r["k"]]: r.asDict() for r in rows}
    if any(kinds[n] == "numeric" for n in names.values()):
        for k, qs in exact_quantiles(long.select("k", "x")).items():
            out[names[k]]["quartiles"] = qs
    return out


def _span_days(lo, hi):
    if lo is None or hi is None:
        return None
    return (hi - lo).days


def flags_from(name: str, data_type, count: int, distinct: int | None, st: dict) -> dict:
    """Cardinality, 0/1-flag and identifier flags of one column."""
    ratio = distinct / count if (distinct is not None and count) else None
    probable_key = bool(count >= 2 and ratio is not None and ratio >= KEY_RATIO)
    almost_constant = bool(count >= 2 and distinct is not None and (distinct <= 1 or ratio <= CONSTANT_RATIO))
    binary = identifier = None
    if isinstance(data_type, T.NumericType):
        binary = bool(count > 0 and st.get("zero_one") and st.get("fmin") == 0 and st.get("fmax") == 1)
        whole = bool(count > 0 and st.get("whole"))
        named = name.lower() == "id" or name.lower().endswith("_id")
        integral = isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        dense = False
        if integral and count >= 2 and distinct == count and st.get("imin") is not None:
            span = st["imax"] - st["imin"] + 1
            dense = count / float(span) >= DENSE_RATIO
        identifier = bool(whole and (named or dense))
    return {"probable_key": probable_key, "almost_constant": almost_constant,
            "binary": binary, "identifier": identifier}


PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("missing", T.LongType(), False),
    T.StructField("missing_pct", T.DoubleType(), False),
    T.StructField("mean", T.DoubleType()), T.StructField("median", T.DoubleType()),
    T.StructField("std", T.DoubleType()), T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()), T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("min_date", T.TimestampNTZType()), T.StructField("max_date", T.TimestampNTZType()),
    T.StructField("range_days", T.LongType()),
    T.StructField("true_count", T.LongType()), T.StructField("false_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()), T.StructField("mean_length", T.DoubleType()),
    T.StructField("top_values", TOP_TYPE),
    T.StructField("probable_key", T.BooleanType()), T.StructField("almost_constant", T.BooleanType()),
    T.StructField("binary", T.BooleanType()), T.StructField("identifier", T.BooleanType()),
])


def missing_pct(missing: int, rows: int) -> float:
    return round(100.0 * missing / rows, 2) if rows else 0.0


def _stored_kind(dt) -> str | None:
    """The semantic type of a column that is profiled from values as stored; None if its text is needed."""
    return None if isinstance(dt, T.DecimalType) else _is_native(dt)


def text_counts(df: DataFrame, columns: dict[int, str]) -> DataFrame:
    """The distinct texts (k, v) of several columns with their row counts w; ``columns`` maps k to names."""
    items = [F.struct(F.lit(k).alias("k"), as_text(df, name).alias("v")) for k, name in columns.items()]
    return (df.select(F.explode(F.array(*items)).alias("p")).select("p.*").where(F.col("v").isNotNull())
            .groupBy("k", "v").agg(F.count(F.lit(1)).alias("w")))


def stored_counts(df: DataFrame, columns: dict[int, str]) -> DataFrame:
    """The distinct numbers, times and booleans of several columns with their row counts w.

    Values keep a fixed width: whole numbers and booleans are in ``i``, other
    numbers in ``x``, times in ``t``. NaN and null are not values.
    """
    items = []
    for k, name in columns.items():
        i, x, t = F.lit(None), F.lit(None), F.lit(None)
        if isinstance(df.schema[name].dataType, (*INTEGRAL, T.BooleanType)):
            i = q(name)
        elif _is_float(df.schema[name].dataType):
            x = present(df, name)
            # Grouping takes -0.0 for 0.0; as texts they are two values.
            i = F.when(x == 0, F.when(x.cast("string") == "-0.0", 1))
        else:
            t = q(name)
        items.append(F.struct(F.lit(k).alias("k"), i.cast("long").alias("i"), x.cast("double").alias("x"),
                              t.cast("timestamp_ntz").alias("t")))
    return (df.select(F.explode(F.array(*items)).alias("p")).select("p.*").where("i IS NOT NULL OR x IS NOT NULL OR t IS NOT NULL")
            .groupBy("k", "i", "x", "t").agg(F.count(F.lit(1)).alias("w")))


def _weighted_detection(values: DataFrame, text_cols: list[int]) -> dict[int, dict]:
    """Detection statistics of text columns from their weighted values."""
    from .inference import DATE_FORMATS, DETECT_FALSE_WORDS, DETECT_TRUE_WORDS
    if not text_cols:
        return {}
    trimmed = (values.where(F.col("k").isin(text_cols))
               .select("k", trim_unicode(F.col("v")).alias("t"), "w")
               .groupBy("k", "t").agg(F.sum("w").alias("w")))
    t, w = F.col("t"), F.col("w")
    is_bool = F.lower(t).isin(*DETECT_TRUE_WORDS, *DETECT_FALSE_WORDS)
    is_num = parse_number(t).isNotNull()
    exprs = []
    for j, fmt in enumerate(DATE_FORMATS):
        ok = parse_date(t, fmt, trimmed=True).isNotNull()
        exprs += [F.sum(F.when(ok, w).otherwise(0)).alias(f"d{j}"), F.min(F.when(~ok, t)).alias(f"f{j}")]
    rows = trimmed.groupBy("k").agg(
        F.sum(w).alias("n"), F.count(F.lit(1)).alias("distinct"),
        F.sum(F.when(is_bool, w).otherwise(0)).alias("b"), F.min(F.when(~is_bool, t)).alias("bf"),
        F.sum(F.when(is_num, w).otherwise(0)).alias("m"), F.min(F.when(~is_num, t)).alias("mf"),
        *exprs).collect()
    return {r["k"]: r.asDict() for r in rows}


def _typed_texts(texts: DataFrame, fields, kinds: dict[int, str], formats: dict[int, str | None]) -> DataFrame:
    """Counted texts read by their column's type: number x, time ts, boolean bo, length ln; n and i as stored."""
    k, v = F.col("k"), F.col("v")
    n, i = F.lit(None).cast("double"), F.lit(None).cast("long")
    ts = F.lit(None).cast("timestamp_ntz")
    for c, f in enumerate(fields):
        if isinstance(f.dataType, T.NumericType):
            n = F.when(k == c, v.cast(f.dataType).cast("double")).otherwise(n)
            if isinstance(f.dataType, INTEGRAL):
                i = F.when(k == c, v.cast("long")).otherwise(i)

    def of(kind, *types):
        return [c for c, f in enumerate(fields) if kinds[c] == kind and (_is_native(f.dataType) in types)]

    x = (F.when(k.isin(of("numeric", "numeric")), n).when(k.isin(of("numeric", "boolean")), v.cast("boolean").cast("double"))
         .when(k.isin(of("numeric", None, "date")), parse_number(v)))
    for fmt in sorted({fmt for fmt in formats.values() if fmt}):
        ts = F.when(k.isin([c for c in formats if formats[c] == fmt]), parse_date(v, fmt)).otherwise(ts)
    bo = (F.when(k.isin(of("boolean", "numeric")), F.when(n == 1, True).when(n == 0, False))
          .when(k.isin(of("boolean", None, "date")), parse_boolean(v)))
    return texts.select("k", "w", n.alias("n"), i.alias("i"), x.alias("x"), ts.alias("ts"), bo.alias("bo"), F.char_length(v).alias("ln"))


def _typed_natives(natives: DataFrame, kinds: dict[int, str]) -> DataFrame:
    """Values counted as stored, in the columns of ``_typed_texts``."""
    boolean = F.col("k").isin([c for c, kind in kinds.items() if kind == "boolean"])
    n = F.when(~boolean, F.coalesce("x", F.col("i").cast("double")))
    return natives.select("k", "w", n.alias("n"), "i", n.alias("x"), F.col("t").alias("ts"),
                          F.when(boolean, F.col("i") == 1).alias("bo"), F.lit(None).cast("int").alias("ln"))


def _weighted_statistics(typed: DataFrame) -> dict[int, dict]:
    """Counts, extremes, mean and flags of every column from its counted values."""
    n, x, w = F.col("n"), F.col("x"), F.col("w")
    xw = F.when(x.isNotNull(), w)
    rows = typed.groupBy("k").agg(
        F.sum(w).alias("n"), F.count(F.lit(1)).alias("distinct"), (F.sum(x * w) / F.sum(xw)).alias("mean"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.min("ts").alias("dmin"), F.max("ts").alias("dmax"),
        F.sum(F.when(F.col("bo"), w).otherwise(0)).alias("true"), F.sum(F.when(~F.col("bo"), w).otherwise(0)).alias("false"),
        (F.sum(F.col("ln") * w) / F.sum(w)).alias("mean_length"),
        F.bool_and(F.when(n.isNotNull(), n == F.floor(n))).alias("whole"),
        F.bool_and(F.when(n.isNotNull(), n.isin(0.0, 1.0))).alias("zero_one"),
        F.min(n).alias("fmin"), F.max(n).alias("fmax"), F.min("i").alias("imin"), F.max("i").alias("imax"))
    return {r["k"]: r.asDict() for r in rows.collect()}


def profile_rows(df: DataFrame, guesses: list[Guess] | None = None) -> list[tuple]:
    """One profile row per column (see ``PROFILE_SCHEMA``), chosen by its type.

    Without guesses the types are detected; a column absent from the given
    guesses is profiled as text. The table is read into weighted
    (column, value, count) rows; detection, frequencies, distinct counts and
    every statistic then come from those rows (exact quantiles, the deviation
    a second pass around the weighted mean), so a repeated value is parsed
    and moved once. Numbers, times and booleans that are profiled as such are
    counted as stored; only other columns are turned into text.
    """
    return profile_tables([df], [guesses])[0]


def profile_tables(frames: list[DataFrame], guesses: list | None = None) -> list[list[tuple]]:
    """``profile_rows`` of several tables at once.

    The tables' counted values are unioned under one column index, so every
    later step (detection, statistics, quantiles, deviation, top values) is
    one job for all tables together rather than one per table.
    """
    from .inference import MAX_CATEGORY_RATIO, MIN_MATCH_RATIO, _elect
    guesses = guesses or [None] * len(frames)
    slots = [(j, f) for j, df in enumerate(frames) for f in df.schema.fields]
    fields = [f for _, f in slots]
    named = [{g.column_name: g for g in (gs or [])} for gs in guesses]
    # The type of each column; None until it is detected.
    kinds = {i: (_is_native(f.dataType) if guesses[j] is None else named[j][f.name].type if f.name in named[j] else "text")
             for i, (j, f) in enumerate(slots)}
    stored = {i for i, f in enumerate(fields) if kinds[i] is not None and kinds[i] == _stored_kind(f.dataType)}
    sized = reduce(DataFrame.unionByName,
                   [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(j).alias("j"), "n") for j, df in enumerate(frames)])
    totals = {r["j"]: r["n"] for r in sized.collect()}

    def counted(count, some) -> DataFrame | None:
        parts = [(df, {i: fields[i].name for i in sorted(some) if slots[i][0] == j}) for j, df in enumerate(frames)]
        parts = [count(df, columns) for df, columns in parts if columns]
        return reduce(DataFrame.unionByName, parts).persist() if parts else None

    texts = counted(text_counts, set(kinds) - stored)
    natives = counted(stored_counts, stored)
    stats, numbers, ranked = {}, [], []
    try:
        if texts is not None:
            counts = {r["k"]: r["n"] for r in texts.groupBy("k").agg(F.sum("w").alias("n")).collect()}
            formats = {i: named[slots[i][0]][fields[i].name].date_format for i, kind in kinds.items()
                       if kind == "date" and _is_native(fields[i].dataType) is None}
            det = _weighted_detection(texts, [i for i in kinds if i in counts and (
                kinds[i] is None or (i in formats and not formats[i]))])
            for i in [i for i, kind in kinds.items() if kind is None]:
                if i not in counts:
                    kinds[i] = "text"
                    continue
                n, st = counts[i], det[i]
                fmt, ratio, _ = _elect(st, "", n)
                if st["b"] / n > MIN_MATCH_RATIO:
                    kinds[i] = "boolean"
                elif st["m"] / n > MIN_MATCH_RATIO:
                    kinds[i] = "numeric"
                elif fmt is not None and ratio > MIN_MATCH_RATIO:
                    kinds[i] = "date"
                    formats[i] = fmt
                else:
                    kinds[i] = "category" if st["distinct"] / n <= MAX_CATEGORY_RATIO else "text"
            for i in formats:
                if not formats[i] and i in det:
                    formats[i] = _elect(det[i], "", det[i]["n"])[0]
            typed = _typed_texts(texts, fields, kinds, formats)
            stats |= _weighted_statistics(typed)
            numbers.append(typed.select("k", "x", "w"))
            ranked.append(texts.select("k", "v", "w"))
        if natives is not None:
            typed = _typed_natives(natives, kinds)
            stats |= _weighted_statistics(typed)
            numbers.append(typed.select("k", "x", "w"))
            dates = [i for i in stored if isinstance(fields[i].dataType, T.DateType)]
            day = F.col("t").cast("date").cast("string")
            ranked.append(natives.where(F.col("t").isNotNull()).select(
                "k", F.when(F.col("k").isin(dates), day).otherwise(F.col("t").cast("string")).alias("v"), "w"))
        # Columns without values have no type of their own.
        kinds |= {i: "text" for i in kinds if i not in stats and guesses[slots[i][0]] is None}
        means = [(k, st["mean"]) for k, st in stats.items() if kinds[k] == "numeric" and st["mean"] is not None]
        spread_rows = {}
        if means:
            measured = reduce(DataFrame.unionByName, numbers).where(F.col("k").isin([k for k, _ in means]) & F.col("x").isNotNull())
            for k, qs in exact_quantiles(measured, w="w").items():
                stats[k]["quartiles"] = qs
            centre = measured.sparkSession.createDataFrame(means, "k int, _m double")
            off = F.col("x") - F.col("_m")
            dev = (measured.join(F.broadcast(centre), "k")
                   .groupBy("k").agg(F.sum(F.col("w") * off * off).alias("ss"), F.sum("w").alias("nn")))
            spread_rows = {r["k"]: (r["ss"] / (r["nn"] - 1) if r["nn"] > 1 else None) for r in dev.collect()}
        wk = Window.partitionBy("k").orderBy(F.col("w").desc(), F.col("v"))
        listed = [i for i, kind in kinds.items() if kind in ("category", "text", "date")]
        best = [r for part in ranked for r in part.where(F.col("k").isin(listed))
                .withColumn("r", F.row_number().over(wk)).where(F.col("r") <= TOP_VALUES).collect()]
    finally:
        for held in (texts, natives):
            if held is not None:
                held.unpersist()
    tops: dict[int, list] = {}
    for r in sorted(best, key=lambda r: (r["k"], r["r"])):
        tops.setdefault(r["k"], []).append((r["v"], r["w"]))
    out = [[] for _ in frames]
    for i, f in enumerate(fields):
        table = slots[i][0]
        total = totals[table]
        st = stats.get(i, {})
        kind = kinds[i]
        count, distinct = st.get("n", 0), st.get("distinct", 0)
        numeric = kind == "numeric"
        q1 = med = q3 = None
        if numeric and st.get("quartiles"):
            q1, med, q3 = st["quartiles"]
        var = spread_rows.get(i)
        fl = flags_from(f.name, f.dataType, count, distinct, st)
        out[table].append((
            f.name, kind, count, total - count, missing_pct(total - count, total),
            st.get("mean") if numeric else None, med, (var ** 0.5 if var is not None else None) if numeric else None,
            st.get("min") if numeric else None, st.get("max") if numeric else None, q1, q3,
            st.get("dmin") if kind == "date" else None, st.get("dmax") if kind == "date" else None,
            _span_days(st.get("dmin"), st.get("dmax")) if kind == "date" else None,
            st.get("true", 0) if kind == "boolean" else None, st.get("false", 0) if kind == "boolean" else None,
            distinct if kind in ("category", "text") else None,
            st.get("mean_length") if kind in ("category", "text") else None,
            [(v_, c) for v_, c in tops.get(i, [])] if kind in ("category", "text", "date") else None,
            fl["probable_key"], fl["almost_constant"], fl["binary"], fl["identifier"],
        ))
    return out


def profile_rows_by_pass(df: DataFrame, guesses: list[Guess] | None = None) -> list[tuple]:
    """``profile_rows`` computed by separate row-level passes (detection, statistics, frequencies).

    Kept as an independent formulation of the same profile.
    """
    with pinned(df) as held:
        return _profile_rows(held, guesses)


def _profile_rows(df: DataFrame, guesses: list[Guess] | None) -> list[tuple]:
    if guesses is None:
        guesses = detect(df)
    by_name = {g.column_name: g for g in guesses}
    kinds = {f.name: (by_name[f.name].type if f.name in by_name else "text") for f in df.schema.fields}
    formats = {}
    for name, kind in kinds.items():
        if kind == "date" and isinstance(df.schema[name].dataType, T.StringType):
            fmt = by_name[name].date_format if name in by_name else None
            formats[name] = fmt if fmt else elect_date_format(df, name)[0]
    stats = column_stats(df, kinds, formats)
    freq = frequencies(df, list(df.columns))
    rows = []
    for f in df.schema.fields:
        st, kind, fr = stats[f.name], kinds[f.name], freq[f.name]
        count, total = st["count"], st["rows"]
        q1 = med = q3 = None
        if st.get("quartiles"):
            q1, med, q3 = st["quartiles"]
        fl = flags_from(f.name, f.dataType, count, fr["distinct"], st)
        rows.append((
            f.name, kind, count, total - count, missing_pct(total - count, total),
            st.get("mean"), med, st.get("std"), st.get("min"), st.get("max"), q1, q3,
            st.get("dmin"), st.get("dmax"), _span_days(st.get("dmin"), st.get("dmax")),
            st.get("true"), st.get("false"),
            fr["distinct"] if kind in ("category", "text") else None,
            st.get("mean_length"),
            [(v, c) for v, c in fr["top"]] if kind in ("category", "text", "date") else None,
            fl["probable_key"], fl["almost_constant"], fl["binary"], fl["identifier"],
        ))
    return rows


def profile(df: DataFrame, guesses: list[Guess] | None = None) -> DataFrame:
    """The full profile of every column as a table."""
    return df.sparkSession.createDataFrame(profile_rows(df, guesses), PROFILE_SCHEMA)


# -- focused profiles ------------------------------------------------------------------

def profile_missing(df: DataFrame) -> list[tuple]:
    """(column_name, count, missing, missing_pct) per column."""
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(present(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
                 ).collect()[0]
    total = row["rows"]
    return [(f.name, row[f"c{i}"], total - row[f"c{i}"], missing_pct(total - row[f"c{i}"], total))
            for i, f in enumerate(df.schema.fields)]


def profile_numeric(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column_name, values, mean, median, std, min, max, q1, q3) per column."""
    st = column_stats(df, {c: "numeric" for c in columns}, flags=False)
    out = []
    for c in columns:
        s = st[c]
        q1, med, q3 = s["quartiles"] if s.get("quartiles") else (None, None, None)
        out.append((c, s["values"], s["mean"], med, s["std"], s["min"], s["max"], q1, q3))
    return out


def profile_date(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column_name, min, max, range_days) per column; text by its elected format."""
    formats = {c: elect_date_format(df, c)[0] for c in columns
               if isinstance(df.schema[c].dataType, T.StringType)}
    st = column_stats(df, {c: "date" for c in columns}, formats, flags=False)
    return [(c, st[c]["dmin"], st[c]["dmax"], _span_days(st[c]["dmin"], st[c]["dmax"])) for c in columns]


def profile_boolean(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column_name, true_count, false_count) per column."""
    st = column_stats(df, {c: "boolean" for c in columns}, flags=False)
    return [(c, st[c]["true"], st[c]["false"]) for c in columns]


def profile_category(df: DataFrame, columns: list[str], top: int = TOP_VALUES) -> list[tuple]:
    """(column_name, distinct_count, top_values) per column."""
    fr = frequencies(df, columns, top)
    return [(c, fr[c]["distinct"], fr[c]["top"]) for c in columns]


def profile_text(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column_name, distinct_count, mean_length) per column."""
    st = column_stats(df, {c: "text" for c in columns}, flags=False)
    distinct = {}
    from .inference import distinct_counts
    distinct = distinct_counts(df, columns)
    return [(c, distinct[c], st[c]["mean_length"]) for c in columns]


def column_flags(df: DataFrame, counted: list[str] | None = None) -> list[tuple]:
    """(column_name, count, distinct, probable_key, almost_constant, binary, identifier).

    Counting distinct values moves them between tasks. ``counted`` names the columns
    that need it, all by default; for the others distinct is null, and the flags that
    depend on it are false.
    """
    kinds = {f.name: "flags" for f in df.schema.fields}
    st = column_stats(df, kinds)
    from .inference import distinct_counts
    distinct = distinct_counts(df, list(df.columns) if counted is None else counted)
    out = []
    for f in df.schema.fields:
        count = st[f.name]["count"]
        fl = flags_from(f.name, f.dataType, count, distinct.get(f.name), st[f.name])
        out.append((f.name, count, distinct.get(f.name), fl["probable_key"], fl["almost_constant"],
                    fl["binary"], fl["identifier"]))
    return out
