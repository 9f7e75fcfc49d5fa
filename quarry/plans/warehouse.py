"""Warehouse audit and view jobs: keys, references, row rules, positions, calendar."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import constraints as cs
from ..operators import portfolio as pf
from ..operators import warehouse as wh
from ..operators.timeseries import price_panel
from ..functions.parsing import iso_date
from ..session import run_dir
from ..sources.sinks import write_parquet
from ..sources.tables import SCHEMAS, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key values occurring more than once, per table."""
    return _union([cs.duplicate_keys(read_table(spark, base_dir, t), keys, t)
                   for t, keys in cs.PRIMARY_KEYS.items()])


def _relation(child, child_col, parent, parent_col):
    return f"{child}.{child_col} -> {parent}.{parent_col}"


def _all_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {t for r in cs.FOREIGN_KEYS for t in (r[0], r[2])}
    frames = {t: read_table(spark, base_dir, t) for t in tables}
    return cs.orphans_by_table(frames, frames)


def check_foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null references without a parent row, per relation and value."""
    return _all_orphans(spark, base_dir)


def check_row_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each NOT NULL and CHECK rule, every rule listed."""
    tables = []
    for r in cs.ROW_RULES:
        if r.table not in tables:
            tables.append(r.table)
    return _union([cs.rule_violations(read_table(spark, base_dir, t), [r for r in cs.ROW_RULES if r.table == t])
                   for t in tables])


def validate_warehouse(spark: SparkSession, base_dir: str, check_references: bool = True) -> DataFrame:
    """One audit over the whole warehouse: violations per (table, check type, check).

    Each table is grouped once by its key, which yields both its repeated
    keys and its row-rule violations; every child table is read once for all
    of its references. ``check_references=False`` skips the reference checks,
    as for a bulk load.
    """
    parts = []
    for t, keys in cs.PRIMARY_KEYS.items():
        rules = [r for r in cs.ROW_RULES if r.table == t]
        audit = cs.table_audit(read_table(spark, base_dir, t), keys, rules)
        checks = [F.struct(F.lit("unique").alias("check_type"), F.lit("|".join(keys)).alias("check_name"),
                           F.col("repeated").alias("violations"))]
        checks += [F.struct(F.lit("rule").alias("check_type"), F.lit(r.name).alias("check_name"),
                            F.col(f"r{i}").alias("violations")) for i, r in enumerate(rules)]
        parts.append(audit.select(F.lit(t).alias("table_name"), F.explode(F.array(*checks)).alias("c"))
                     .select("table_name", "c.check_type", "c.check_name", "c.violations"))
    if check_references:
        found = _all_orphans(spark, base_dir).groupBy("relation").agg(F.sum("rows").alias("rows"))
        listed = spark.createDataFrame([(c, _relation(c, cc, p, pc)) for c, cc, p, pc in cs.FOREIGN_KEYS],
                                       "table_name string, relation string")
        parts.append(listed.join(found, "relation", "left").select(
            "table_name", F.lit("foreign").alias("check_type"), F.col("relation").alias("check_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("violations")))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def validate_warehouse_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The audit, written to the table ``audit`` under ``target`` and read back."""
    path = os.path.join(target or run_dir(spark, "validation"), "audit")
    write_parquet(validate_warehouse(spark, base_dir), path)
    return spark.read.parquet(path)


def apply_defaults(batch: DataFrame, table: str = "trades") -> DataFrame:
    """A loaded batch completed to the table's columns with the warehouse defaults."""
    return cs.apply_defaults(batch, SCHEMAS[table], cs.DEFAULTS.get(table, {}))


def positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions per portfolio and ticker."""
    return wh.positions(read_table(spark, base_dir, "trades"), read_table(spark, base_dir, "transaction_types"),
                        read_table(spark, base_dir, "portfolios"))


def calendar_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar over the quotes' date range."""
    quotes = read_table(spark, base_dir, "quotes")
    return wh.calendar_dimension(quotes.select(iso_date(F.col("date")).alias("date")))


def _snowflake(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return wh.asset_snowflake(pf.asset_dimension(read_table(spark, base_dir, "assets")))


def assets_full_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full asset view over the snowflake derived from the catalog."""
    return wh.assets_full(_snowflake(spark, base_dir))


def assets_flat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy flat asset view."""
    return wh.assets_flat(wh.assets_full(_snowflake(spark, base_dir)))


def bi_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices with asset attributes, as published for BI tools."""
    panel = price_panel(read_table(spark, base_dir, "quotes"))
    return wh.bi_dataset(panel, pf.asset_dimension(read_table(spark, base_dir, "assets")))


def payout_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payout income per portfolio and payment year."""
    return pf.payout_income(read_table(spark, base_dir, "payouts"))


def position_values_job(spark: SparkSession, base_dir: str, fx_code: int = 1) -> DataFrame:
    """Open positions valued at the latest close, also in reais."""
    from ..operators.timeseries import latest_prices
    held = positions_job(spark, base_dir)
    latest = latest_prices(read_table(spark, base_dir, "quotes"))
    dim = pf.asset_dimension(read_table(spark, base_dir, "assets"))
    fx = pf.latest_fx(read_table(spark, base_dir, "indicators"), fx_code)
    return pf.position_values(held, latest, dim, fx)
