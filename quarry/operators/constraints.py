"""Warehouse integrity as audits: keys, references, row rules and defaults.

Spark tables enforce no constraints, so the warehouse's PRIMARY KEY, UNIQUE,
FOREIGN KEY, NOT NULL and CHECK rules are checked as queries that return the
violations. Key and reference checks first reduce the child to its distinct
values with map-side combine, so a hot key costs one row per partition
before any shuffle; parents are broadcast only after their size is counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import iso_date

# Primary keys of the warehouse tables.
PRIMARY_KEYS = {
    "quotes": ("ticker", "date"),
    "trades": ("transaction_id",),
    "payouts": ("payout_id",),
    "indicators": ("code", "date"),
    "assets": ("ticker",),
    "portfolios": ("portfolio_id",),
    "series": ("code",),
    "transaction_types": ("transaction_type_id",),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("quotes", "ticker", "assets", "ticker"),
    ("trades", "ticker", "assets", "ticker"),
    ("payouts", "ticker", "assets", "ticker"),
    ("trades", "portfolio_id", "portfolios", "portfolio_id"),
    ("payouts", "portfolio_id", "portfolios", "portfolio_id"),
    ("trades", "transaction_type_id", "transaction_types", "transaction_type_id"),
    ("indicators", "code", "series", "code"),
)


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    kind: str  # "not_null" or "check"
    build: Callable[[], Column]

    @property
    def expr(self) -> Column:
        return self.build()


def _c(name):
    return F.col(name)


# NOT NULL and CHECK rules of the warehouse, named by their text.
ROW_RULES = (
    Rule("quotes", "close not null", "not_null", lambda: _c("close")),
    Rule("quotes", "high >= low", "check", lambda: _c("high") >= _c("low")),
    Rule("trades", "quantity > 0", "check", lambda: _c("quantity") > 0),
    Rule("trades", "unit_price >= 0", "check", lambda: _c("unit_price") >= 0),
    Rule("trades", "fees >= 0", "check", lambda: _c("fees") >= 0),
    Rule("trades", "fees not null", "not_null", lambda: _c("fees")),
    Rule("payouts", "payment_date >= ex_date", "check",
         lambda: iso_date(_c("payment_date")) >= iso_date(_c("ex_date"))),
    Rule("transaction_types", "direction in (-1, 0, 1)", "check", lambda: _c("direction").isin(-1, 0, 1)),
)

# Column defaults applied to batches that omit a column.
DEFAULTS = {
    "trades": {"fees": 0.0},
    "payouts": {"tax_withheld": 0.0},
}


def key_text(columns) -> Column:
    """Key columns as text joined by ``|`` (values as stored)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def duplicate_keys(df: DataFrame, keys, table_name: str) -> DataFrame:
    """Every key value occurring in more than one row; keys with a null part never collide."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "occurrences")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows carry each."""
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("v")).distinct()
    return (values.join(keys, "v", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("v").cast("string").alias("orphan_value"), "rows"))


def orphans_by_table(children: dict[str, DataFrame], parents: dict[str, DataFrame],
                     relations=FOREIGN_KEYS) -> DataFrame:
    """Orphans of many relations, reading each child and parent table once.

    Each child's reference columns are unpivoted into (relation, parent,
    value) rows and counted per value with map-side combine; the parents'
    key values, labelled by parent, are the other side of one anti join.
    Values compare as text, exactly.
    """
    counted = []
    for child, df in children.items():
        mine = [r for r in relations if r[0] == child]
        if not mine:
            continue
        refs = F.explode(F.array(*[
            F.struct(F.lit(f"{c}.{cc} -> {p}.{pc}").alias("relation"), F.lit(f"{p}.{pc}").alias("parent"),
                     F.col(cc).cast("string").alias("v"))
            for c, cc, p, pc in mine]))
        counted.append(df.select(refs.alias("r")).select("r.*").where(F.col("v").isNotNull())
                       .groupBy("relation", "parent", "v").agg(F.count(F.lit(1)).alias("rows")))
    keys = []
    for p, pc in sorted({(r[2], r[3]) for r in relations}):
        keys.append(parents[p].where(F.col(pc).isNotNull())
                    .select(F.lit(f"{p}.{pc}").alias("parent"), F.col(pc).cast("string").alias("v")).distinct())
    values, known = counted[0], keys[0]
    for part in counted[1:]:
        values = values.unionByName(part)
    for part in keys[1:]:
        known = known.unionByName(part)
    return (values.join(known, ["parent", "v"], "left_anti")
            .select("relation", F.col("v").alias("orphan_value"), "rows"))


def rule_violations(df: DataFrame, rules) -> DataFrame:
    """Rows breaking each rule, from one aggregate; a CHECK that is unknown passes."""
    exprs = []
    for i, r in enumerate(rules):
        broken = r.expr.isNull() if r.kind == "not_null" else ~F.coalesce(r.expr, F.lit(True))
        exprs.append(F.struct(F.lit(r.table).alias("table_name"), F.lit(r.name).alias("rule_name"),
                              F.count_if(broken).alias("violations")).alias(f"r{i}"))
    one = df.agg(*exprs)
    return one.select(F.explode(F.array(*[F.col(f"r{i}") for i in range(len(rules))])).alias("r")) \
              .select("r.table_name", "r.rule_name", "r.violations")


def table_audit(df: DataFrame, keys, rules) -> DataFrame:
    """Key repeats and row-rule violations of one table from a single grouped pass.

    Rows are grouped by the key with map-side combine; each group carries its
    row count and its count of rows breaking each rule, so the rule totals
    come out of the same shuffle the key check needs. Groups with a null key
    part never count as repeats. Returns one row: ``repeated`` (rows whose
    key occurs more than once) and one column ``r<i>`` per rule.
    """
    broken = [(r.expr.isNull() if r.kind == "not_null" else ~F.coalesce(r.expr, F.lit(True))) for r in rules]
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.count_if(b).alias(f"r{i}") for i, b in enumerate(broken)])
    repeated = F.when(complete & (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return groups.agg(F.coalesce(F.sum(repeated), F.lit(0)).cast("bigint").alias("repeated"),
                      *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).cast("bigint").alias(f"r{i}") for i in range(len(rules))])


def apply_defaults(batch: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """The batch with every column of ``schema`` in order; omitted columns get their default.

    A column the batch carries is never overwritten, nulls included. An
    omitted column without a default is null.
    """
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)
