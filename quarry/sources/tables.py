"""Explicit schemas of the market-data warehouse and a typed reader for it.

Reading with a declared schema skips inference, fixes the types a job relies
on, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "assets": _schema(("ticker", _S), ("name", _S), ("type", _S), ("country", _S),
                      ("currency", _S), ("sector", _S), ("exchange", _S), ("catalog", _S),
                      ("catalog_position", _L)),
    "quotes": _schema(("ticker", _S), ("date", _S), ("open", _D), ("high", _D), ("low", _D),
                      ("close", _D), ("volume", _L), ("data_source_id", _L), ("batch_id", _L),
                      ("loaded_at", _TS)),
    "indicators": _schema(("code", _L), ("date", _S), ("value", _D), ("loaded_at", _TS)),
    "series": _schema(("code", _L), ("name", _S), ("unit", _S), ("frequency", _S)),
    "trades": _schema(("transaction_id", _L), ("ticker", _S), ("date", _S),
                      ("institution_id", _L), ("portfolio_id", _L), ("transaction_type_id", _L),
                      ("quantity", _D), ("unit_price", _D), ("fees", _D)),
    "transaction_types": _schema(("transaction_type_id", _L), ("name", _S), ("direction", _L)),
    "portfolios": _schema(("portfolio_id", _L), ("name", _S), ("description", _S),
                          ("target_allocation", _S), ("currency_id", _L), ("created_at", _TS)),
    "payouts": _schema(("payout_id", _L), ("ticker", _S), ("institution_id", _L),
                       ("portfolio_id", _L), ("payout_type_id", _L), ("ex_date", _S),
                       ("payment_date", _S), ("gross_amount", _D), ("tax_withheld", _D)),
    "api_responses": _schema(("request_id", _L), ("endpoint", _S), ("subject", _S),
                             ("attempt", _I), ("requested_at", _TS), ("status", _I),
                             ("error_code", _S), ("body", _S)),
    "constituents": _schema(("symbol", _S), ("security", _S), ("gics_sector", _S),
                            ("gics_sub_industry", _S), ("headquarters", _S), ("date_added", _S),
                            ("cik", _S), ("founded", _S)),
    "expenses": _schema(("workbook", _S), ("sheet", _S), ("spent_on", _S), ("category", _S),
                        ("description", _S), ("amount", _S), ("paid", _S), ("account_id", _L),
                        ("installments", _L), ("is_fixed", _L)),
    "web_requests": _schema(("request_id", _L), ("url", _S), ("api_key_env", _S)),
    "web_responses": _schema(("url", _S), ("attempt", _I), ("status", _I), ("failure", _S), ("body", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
