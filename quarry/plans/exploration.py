"""Exploration jobs over uploaded tables: parsing, type detection and cleaning.

They run on the ``expenses`` sheets, the warehouse's messiest table: mixed
number styles, date layouts and yes/no words, copies and missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_boolean, parse_date, parse_number
from ..operators import cleaning as cl
from ..operators import inference as inf
from ..sources.tables import read_table

EXPENSE_OVERRIDES = {"installments": "category", "is_fixed": "boolean", "spent_on": "date"}
EXPENSE_OPTIONS = {"category": "drop", "installments": "median"}
FILL_OPTIONS = {"installments": "median", "account_id": "mean"}


def _expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "expenses")


def parse_numbers_job(spark: SparkSession, base_dir: str, column: str = "amount") -> DataFrame:
    """Each distinct amount text with the number it reads as."""
    src = _expenses(spark, base_dir).select(column).where(F.col(column).isNotNull()).distinct()
    return src.select(column, parse_number(F.col(column)).alias("value"))


def parse_dates_job(spark: SparkSession, base_dir: str, column: str = "spent_on",
                    date_format: str = "%d/%m/%Y") -> DataFrame:
    """Each distinct date text read with one fixed format."""
    src = _expenses(spark, base_dir).select(column).where(F.col(column).isNotNull()).distinct()
    return src.select(column, parse_date(F.col(column), date_format).alias("parsed"))


def parse_booleans_job(spark: SparkSession, base_dir: str, column: str = "paid") -> DataFrame:
    """Each distinct yes/no text with the boolean it reads as."""
    src = _expenses(spark, base_dir).select(column).where(F.col(column).isNotNull()).distinct()
    return src.select(column, parse_boolean(F.col(column)).alias("parsed"))


def elect_date_format_job(spark: SparkSession, base_dir: str, column: str = "spent_on") -> DataFrame:
    """The date format that explains most values of a column."""
    return inf.elect_date_format_frame(_expenses(spark, base_dir), column)


def detect_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Semantic type guesses of every expenses column."""
    return inf.detect_types(_expenses(spark, base_dir))


def override_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guesses with the user's overrides applied."""
    return inf.override_types(_expenses(spark, base_dir), EXPENSE_OVERRIDES)


def drop_duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct expenses row once."""
    return cl.drop_duplicate_rows(_expenses(spark, base_dir))[0]


def drop_missing_job(spark: SparkSession, base_dir: str, column: str = "category") -> DataFrame:
    """Expenses rows whose category is present."""
    return cl.drop_missing(_expenses(spark, base_dir), column)[0]


def convert_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion report of the deduplicated expenses."""
    deduped = _expenses(spark, base_dir).dropDuplicates()
    return cl.convert_columns(deduped, inf.detect(deduped))[1]


def fill_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fillers used for the numeric expenses columns."""
    return cl.fill_and_drop(_expenses(spark, base_dir), FILL_OPTIONS)[1]


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaning log of a full cleaning run over expenses."""
    return cl.clean(_expenses(spark, base_dir), options=EXPENSE_OPTIONS)[1]


def enforce_contract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract violations per checked column of quotes and indicators."""
    out = None
    for name in ("quotes", "indicators"):
        part = cl.contract_violations(read_table(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out
