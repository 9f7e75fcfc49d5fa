"""Cleaning with an audit log: contract, duplicates, conversion, fill or drop.

The steps run in a fixed order because the order changes the result: rows
are de-duplicated before conversion, and a drop on an earlier column changes
the counts and fillers of later ones. Each step's numbers come from one
aggregate whose conditions already account for the earlier drops, so a
whole cleaning run costs a handful of jobs, independent of the column count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import QuarryError
from ..session import materialize
from .quantiles import exact_quantiles
from ..functions.parsing import DATE_FORMATS, parse_boolean, parse_date, parse_number, trim_unicode
from .inference import Guess, _elect, _date_stats, detect, q

MIN_CONVERT_CONFIDENCE = 0.6
STRATEGIES = ("median", "mean", "keep", "drop")
DATE_COLUMNS = ("date", "data")
VALUE_COLUMNS = ("close", "value", "valor")

LOG_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("detail", T.StringType(), True),
])


@dataclass(frozen=True)
class Action:
    column_name: str
    action: str
    count: int
    detail: str


def log_frame(spark, actions: list[Action]) -> DataFrame:
    rows = [(i + 1, a.column_name, a.action, int(a.count), a.detail) for i, a in enumerate(actions)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


# -- the data contract ---------------------------------------------------------

def contract_violations(df: DataFrame, table_name: str, date_columns=DATE_COLUMNS,
                        value_columns=VALUE_COLUMNS) -> DataFrame:
    """Rows breaking the data contract per checked column, from one aggregate.

    Columns are matched by case-insensitive name: date columns must read as
    dates (text by its elected format, else an ISO cast), value columns as
    non-null numbers (text through ``parse_number``). Nulls are violations.
    """
    spark = df.sparkSession
    checks = []
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        low = field.name.lower()
        c = q(field.name)
        if low in date_columns:
            if isinstance(field.dataType, T.StringType):
                t = trim_unicode(c)
                exprs += [F.count(t).alias(f"c{i}_n"), *_date_stats(f"c{i}_", t),
                          F.count_if(t.try_cast("date").isNotNull()).alias(f"c{i}_iso")]
                checks.append((i, field.name, "date", "text"))
            else:
                exprs.append(F.count(c).alias(f"c{i}_ok"))
                checks.append((i, field.name, "date", "native"))
        elif low in value_columns:
            if isinstance(field.dataType, T.NumericType):
                ok = c.isNotNull() & ~F.isnan(c.cast("double"))
            else:
                ok = parse_number(c.cast("string")).isNotNull()
            exprs.append(F.count_if(ok).alias(f"c{i}_ok"))
            checks.append((i, field.name, "number", "native"))
    schema = "table_name string, column_name string, rule string, violations bigint"
    if not checks:
        return spark.createDataFrame([], schema)
    stats = df.agg(*exprs).collect()[0].asDict()
    rows = []
    for i, name, rule, kind in checks:
        if rule == "date" and kind == "text":
            fmt, _, _ = _elect(stats, f"c{i}_", stats[f"c{i}_n"])
            ok = stats[f"c{i}_d{DATE_FORMATS.index(fmt)}"] if fmt else stats[f"c{i}_iso"]
        else:
            ok = stats[f"c{i}_ok"]
        rows.append((table_name, name, "must_be_date" if rule == "date" else "must_be_non_null_number",
                     int(stats["rows"] - ok)))
    return spark.createDataFrame(rows, schema)


def contract_breaking_rows(df: DataFrame, date_columns=DATE_COLUMNS, value_columns=VALUE_COLUMNS) -> int:
    """Rows that break the contract in at least one checked column (each row counted once)."""
    broken = F.lit(False)
    checked = False
    for f in df.schema.fields:
        low, c = f.name.lower(), q(f.name)
        if low in date_columns:
            checked = True
            if isinstance(f.dataType, T.StringType):
                from .inference import elect_date_format
                fmt = elect_date_format(df, f.name)[0]
                ok = parse_date(c, fmt).isNotNull() if fmt else trim_unicode(c).try_cast("date").isNotNull()
            else:
                ok = c.isNotNull()
            broken = broken | ~ok
        elif low in value_columns:
            checked = True
            if isinstance(f.dataType, T.NumericType):
                ok = c.isNotNull() & ~F.isnan(c.cast("double"))
            else:
                ok = parse_number(c.cast("string")).isNotNull()
            broken = broken | ~ok
    if not checked:
        return 0
    return int(df.agg(F.count_if(broken)).collect()[0][0])


def enforce_contract(df: DataFrame, table_name: str, **kw) -> DataFrame:
    """Fail with ``contract_violation`` naming every breaching column and its count.

    Returns the violation table when the contract holds.
    """
    found = contract_violations(df, table_name, **kw)
    bad = [r for r in found.collect() if r["violations"] > 0]
    if bad:
        raise QuarryError("contract_violation", table=table_name,
                          columns=";".join(f"{r['column_name']}={r['violations']}" for r in bad))
    return found


# -- duplicates, conversion, fill and drop --------------------------------------

def drop_duplicate_rows(df: DataFrame, keep: bool = False) -> tuple[DataFrame, list[Action]]:
    """Distinct rows, and a ``dropped_duplicates`` entry when any went.

    With ``keep`` the distinct rows are materialized in the shared
    checkpoint folder, so later passes read them instead of repeating the
    de-duplication shuffle.
    """
    out = df.dropDuplicates()
    if keep:
        out = materialize(out)
    removed = df.count() - out.count()
    return out, ([Action("", "dropped_duplicates", removed, "identical rows")] if removed else [])


def converter(c: Column, guess: Guess) -> Column | None:
    """The conversion of a text column to its guessed type, or None if none applies."""
    if guess.type == "numeric":
        return parse_number(c.cast("string"))
    if guess.type == "boolean":
        return parse_boolean(c.cast("string"))
    if guess.type == "date" and guess.date_format:
        return parse_date(c, guess.date_format)
    return None


def _already(data_type, target: str) -> bool:
    return ((target == "numeric" and isinstance(data_type, T.NumericType))
            or (target == "boolean" and isinstance(data_type, T.BooleanType))
            or (target == "date" and isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType))))


def conversions(df: DataFrame, guesses: list[Guess],
                min_confidence: float = MIN_CONVERT_CONFIDENCE) -> dict[str, Column]:
    by_name = {g.column_name: g for g in guesses}
    out = {}
    for field in df.schema.fields:
        g = by_name.get(field.name)
        if g is None or g.type not in ("numeric", "boolean", "date") or g.confidence < min_confidence:
            continue
        if _already(field.dataType, g.type):
            continue
        conv = converter(q(field.name), g)
        if conv is not None:
            out[field.name] = conv
    return out


def convert_columns(df: DataFrame, guesses: list[Guess],
                    min_confidence: float = MIN_CONVERT_CONFIDENCE) -> tuple[DataFrame, DataFrame, list[Action]]:
    """Convert confidently guessed text columns; failures become null.

    Returns the converted table, a report (column_name, target_type,
    converted, failed, example) and the log entries.
    """
    convs = conversions(df, guesses, min_confidence)
    by_name = {g.column_name: g for g in guesses}
    exprs = []
    names = list(convs)
    for i, name in enumerate(names):
        raw = q(name)
        failed = raw.isNotNull() & convs[name].isNull()
        exprs += [F.count(raw).alias(f"n{i}"), F.count_if(failed).alias(f"f{i}"),
                  F.min(F.when(failed, trim_unicode(raw.cast("string")))).alias(f"e{i}")]
    stats = df.agg(*exprs).collect()[0].asDict() if exprs else {}
    report, actions = [], []
    for i, name in enumerate(names):
        target = by_name[name].type
        n, f, e = stats[f"n{i}"], stats[f"f{i}"], stats[f"e{i}"]
        report.append((name, target, int(n - f), int(f), e))
        note = (f"{f} value(s) could not be converted to {target} and became null, e.g. {e!r}"
                if f else f"converted to {target}")
        actions.append(Action(name, "converted", n - f, note))
    converted = df.select(*[convs[f.name].alias(f.name) if f.name in convs else q(f.name)
                            for f in df.schema.fields])
    schema = "column_name string, target_type string, converted bigint, failed bigint, example string"
    return converted, df.sparkSession.createDataFrame(report, schema), actions


def _check_strategies(df: DataFrame, options: dict[str, str]) -> None:
    for column, strategy in options.items():
        if strategy not in STRATEGIES:
            raise QuarryError("unknown_strategy", column=column, strategy=strategy)
        if column not in df.columns:
            raise QuarryError("unknown_column", column=column)


def fill_and_drop(df: DataFrame, strategies: dict[str, str]) -> tuple[DataFrame, DataFrame, list[Action]]:
    """Per column in table order: drop rows with nulls, or fill with the median or mean.

    Fillers and counts of a column see only the rows the earlier drops kept,
    and are computed for every column in one aggregate; exact medians are
    found across the cluster (``quantiles.exact_quantiles``). A median or mean on
    a non-numeric column is an error.
    """
    _check_strategies(df, strategies)
    types = {f.name: f.dataType for f in df.schema.fields}
    kept = F.lit(True)
    exprs, plan, medians = [], [], []
    for i, name in enumerate(df.columns):
        strategy = strategies.get(name, "keep")
        c = q(name)
        if strategy == "drop":
            exprs.append(F.count_if(kept & c.isNull()).alias(f"k{i}"))
            plan.append((i, name, strategy))
            kept = kept & c.isNotNull()
        elif strategy in ("median", "mean"):
            if not isinstance(types[name], T.NumericType):
                raise QuarryError("strategy_needs_numeric", column=name, strategy=strategy)
            v = F.when(kept & ~F.isnan(c.cast("double")), c.cast("double"))
            exprs.append(F.count_if(kept & c.isNull()).alias(f"k{i}"))
            if strategy == "mean":
                exprs.append(F.avg(v).alias(f"s{i}"))
            else:
                medians.append(F.struct(F.lit(i).alias("k"), v.alias("x")))
            plan.append((i, name, strategy))
    stats = df.agg(*exprs).collect()[0].asDict() if exprs else {}
    if medians:
        long = df.select(F.explode(F.array(*medians)).alias("p")).select("p.k", "p.x")
        found = exact_quantiles(long, (0.5,))
        for i, name, strategy in plan:
            if strategy == "median":
                stats[f"s{i}"] = found.get(i, [None])[0]
    actions, report, out = [], [], df
    fills = {}
    for i, name, strategy in plan:
        missing = stats[f"k{i}"]
        if strategy == "drop":
            if missing:
                actions.append(Action(name, "dropped_rows", missing, "missing values"))
            continue
        filler = stats[f"s{i}"]
        if missing and filler is not None:
            actions.append(Action(name, "filled_missing", missing, f"{strategy} = {filler}"))
            report.append((name, strategy, float(filler), int(missing)))
            fills[name] = filler
    drops = [name for _, name, s in plan if s == "drop"]
    for name in drops:
        out = out.where(q(name).isNotNull())
    if fills:
        out = out.select(*[_filled(f, fills[f.name]) if f.name in fills else q(f.name)
                           for f in df.schema.fields])
    schema = "column_name string, strategy string, filler double, filled bigint"
    return out, df.sparkSession.createDataFrame(report, schema), actions


def _filled(field, filler: float) -> Column:
    """``coalesce`` with the filler; an integral column becomes double for a fractional filler."""
    integral = isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if integral and float(filler) != int(filler):
        return F.coalesce(q(field.name).cast("double"), F.lit(float(filler))).alias(field.name)
    return F.coalesce(q(field.name), F.lit(filler).cast(field.dataType)).alias(field.name)


def drop_missing(df: DataFrame, column: str) -> tuple[DataFrame, list[Action]]:
    """Rows whose ``column`` is not null, and a ``dropped_rows`` entry when any went."""
    out, _, actions = fill_and_drop(df, {column: "drop"})
    return out, actions


def default_strategies(df: DataFrame, options: dict[str, str]) -> dict[str, str]:
    """Median for numeric columns, keep for the rest, unless ``options`` say otherwise."""
    out = {}
    for f in df.schema.fields:
        if f.name in options:
            out[f.name] = options[f.name]
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = "median"
        else:
            out[f.name] = "keep"
    return out


def clean(df: DataFrame, guesses: list[Guess] | None = None,
          options: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The full cleaning run: contract, duplicates, conversion, then fill or drop.

    ``guesses`` are the types detected on the raw table (detected here when
    not given). Unknown strategies are refused before any data is read.
    Returns the cleaned table and its log.
    """
    options = dict(options or {})
    for column, strategy in options.items():
        if strategy not in STRATEGIES:
            raise QuarryError("unknown_strategy", column=column, strategy=strategy)
    if guesses is None:
        guesses = detect(df)
    enforce_contract(df, "input")
    deduped, actions = drop_duplicate_rows(df, keep=True)
    converted, _, conv_actions = convert_columns(deduped, guesses)
    filled, _, fill_actions = fill_and_drop(converted, default_strategies(converted, options))
    log = log_frame(df.sparkSession, actions + conv_actions + fill_actions)
    return filled, log
