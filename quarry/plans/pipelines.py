"""End-to-end batch jobs: exploration with a report, and validated publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..errors import QuarryError
from ..operators import cleaning as cl
from ..operators import inference as inf
from ..operators import profiling as pr
from ..session import materialize, run_dir
from ..sources import versions
from ..sources.tables import read_table

MISSING_WARNING_PCT = 50.0

REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("metric", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])


def profile_pipeline(df: DataFrame, overrides: dict[str, str] | None = None, clean: bool = True,
                     options: dict[str, str] | None = None, materialize_input: bool = False):
    """Detect, override, optionally clean, then profile with the pre-cleaning types.

    Detection and cleaning each read the input; for a source that is costly
    to read again (a database query, an HTTP fetch, parsed text files) set
    ``materialize_input`` to write it once to the shared checkpoint folder.
    Cleaning stores its de-duplicated rows the same way. Returns (data,
    cleaning log or None, profile table, guesses).
    """
    source = materialize(df) if materialize_input else df
    guesses = inf.override(inf.detect(source), overrides or {})
    log = None
    data = source
    if clean:
        data, log = cl.clean(source, guesses, options)
    kinds = [g for g in guesses if g.column_name in data.columns]
    profile = pr.profile(data, kinds)
    return data, log, profile, guesses


def profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration job over expenses: detect, override, clean, profile."""
    overrides = {"installments": "category", "is_fixed": "boolean", "spent_on": "date"}
    _, _, profile, _ = profile_pipeline(read_table(spark, base_dir, "expenses"), overrides, True,
                                        {"category": "drop", "installments": "median"})
    return profile


def quality_report(spark: SparkSession, profile: DataFrame, log: DataFrame | None, title: str,
                   source: str) -> DataFrame:
    """A report table: provenance, the cleaning log, statistics, top values and warnings.

    Every input here is already small (one row per column or log entry).
    """
    rows = []
    prof = profile.collect()
    for i, (metric, value) in enumerate([("title", title), ("source", source),
                                          ("columns", str(len(prof))),
                                          ("rows", str(prof[0]["count"] + prof[0]["missing"]) if prof else "0")]):
        rows.append(("provenance", i + 1, None, metric, value))
    if log is not None:
        for r in log.orderBy("step").collect():
            rows.append(("cleaning", r["step"], r["column_name"], r["action"], f"{r['count']} ({r['detail']})"))
    stat_names = [f.name for f in pr.PROFILE_SCHEMA.fields if f.name not in ("column_name", "top_values")]
    for i, r in enumerate(prof):
        for metric in stat_names:
            if r[metric] is not None:
                rows.append(("statistics", i + 1, r["column_name"], metric, str(r[metric])))
        for j, tv in enumerate(r["top_values"] or []):
            rows.append(("top_values", j + 1, r["column_name"], tv["value"], str(tv["count"])))
        if r["missing_pct"] >= MISSING_WARNING_PCT:
            rows.append(("warnings", i + 1, r["column_name"], "mostly_missing", str(r["missing_pct"])))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data-quality report of the cleaned expenses."""
    _, log, profile, _ = profile_pipeline(read_table(spark, base_dir, "expenses"), {}, True,
                                          {"category": "drop"})
    return quality_report(spark, profile, log, "expenses", os.path.join(base_dir, "expenses.parquet"))


def publish_validated(spark: SparkSession, base_dir: str, target: str | None = None,
                      raise_on_breach: bool = True) -> DataFrame:
    """Validate quotes and indicators against the contract, then replace all three tables at once.

    ``target`` is the root of the published set; read it with
    :func:`quarry.sources.versions.read`.
    Every input is validated before any write; a breach in either table
    publishes nothing and, with ``raise_on_breach``, ends with
    ``contract_violation``. Returns the per-table report.
    """
    tables = {name: read_table(spark, base_dir, name) for name in ("quotes", "indicators", "assets")}
    report = []
    breaches = []
    for name in ("quotes", "indicators"):
        found = cl.contract_violations(tables[name], name).collect()
        breaches += [f"{name}.{r['column_name']}={r['violations']}" for r in found if r["violations"]]
        broken = any(r["violations"] for r in found)
        report.append([name, cl.contract_breaking_rows(tables[name]) if broken else 0])
    report.append(["assets", 0])
    counts = {name: df.count() for name, df in tables.items()}
    published = not breaches
    if published:
        versions.publish(tables, target or run_dir(spark, "warehouse"))
    out = spark.createDataFrame([(n, counts[n], v, published) for n, v in report],
                                "table_name string, rows bigint, violations bigint, published boolean")
    if breaches and raise_on_breach:
        raise QuarryError("contract_violation", columns=";".join(breaches))
    return out


def publish_validated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The publish report (a breach publishes nothing)."""
    return publish_validated(spark, base_dir, raise_on_breach=False)
