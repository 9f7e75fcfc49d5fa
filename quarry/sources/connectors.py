"""External sources: databases over JDBC, HTTP JSON endpoints and SQL over files.

Database reads run as parallel JDBC partitions with filters pushed down to
the database; passwords never appear in an error. HTTP fetches run on the
executors from a table of requests, with the number of partitions bounding
the concurrency, another try after a pause, and a code for every failure.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import QuarryError
from ..session import materialize
from .tables import read_table

_PASSWORD = re.compile(r"(password\s*[=:]\s*)([^;&\s]+)", re.IGNORECASE)


#: The password in ``//user:password@host``.
_USER_PART = re.compile(r"(//[^/\s:@]*:)[^/\s]*(?=@)")


def mask_secrets(text: str, secrets=()) -> str:
    """Text with ``password=...`` values, passwords in addresses and the given secrets replaced by ``***``."""
    out = _USER_PART.sub(r"\1***", _PASSWORD.sub(r"\1***", text))
    for s in secrets:
        if s:
            out = out.replace(s, "***")
    return out


def scan_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  filters: dict | None = None, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int = 8) -> DataFrame:
    """Rows of a database table or sub-query, read in parallel partitions.

    ``filters`` are equality conditions applied as DataFrame filters, which
    Spark pushes down into the database query. Empty arguments are refused
    before connecting; a filter without a value is an error; errors show
    passwords masked.
    """
    if not url or not url.strip():
        raise QuarryError("database_empty_connection")
    if not table or not table.strip():
        raise QuarryError("database_empty_query")
    for name, value in (filters or {}).items():
        if value is None:
            raise QuarryError("database_missing_parameter", parameter=name)
    props = dict(properties or {})
    secrets = [props.get("password", "")]
    try:
        if partition_column and lower_bound is not None and upper_bound is not None:
            df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                                 upperBound=upper_bound, numPartitions=num_partitions, properties=props)
        else:
            df = spark.read.jdbc(url, table, properties=props)
        for name, value in (filters or {}).items():
            df = df.where(F.col(name) == F.lit(value))
        return df
    except Exception as exc:
        raise QuarryError("database_error", detail=mask_secrets(str(exc), secrets)[:500]) from None


def snapshot_to_parquet(spark: SparkSession, url: str, tables: dict[str, str], properties: dict | None = None,
                        compression: str = "zstd") -> None:
    """Copy whole database tables to Parquet folders, replacing what was there.

    ``tables`` maps a database table to its target folder.
    """
    from .sinks import write_parquet
    for table, target in tables.items():
        write_parquet(scan_database(spark, url, table, properties), target, compression)


# -- HTTP ----------------------------------------------------------------------------

Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body). Raises TimeoutError or ConnectionError."""
    req = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except TimeoutError:
        raise
    except (urllib.error.URLError, OSError) as exc:
        if "timed out" in str(exc):
            raise TimeoutError(str(exc)) from None
        raise ConnectionError(str(exc)) from None


def fetch_one(url: str, headers: dict, transport: Transport, timeout: float = 30.0,
              attempts: int = 3, backoff: float = 2.0, sleep=time.sleep) -> tuple[int | None, str | None, str | None, int]:
    """Fetch JSON, trying again after any failure: (status, body, error_code, attempt) of the last try."""
    for attempt in range(1, attempts + 1):
        status = body = None
        try:
            status, body = transport(url, headers, timeout)
        except TimeoutError:
            code = "api_timeout"
        except ConnectionError:
            code = "api_connection"
        else:
            if status == 429:
                code = "api_rate_limited"
            elif status is None or not 200 <= status < 300:
                code = "api_http_error"
            else:
                try:
                    json.loads(body)
                    return status, body, None, attempt
                except (TypeError, ValueError):
                    code = "api_not_json"
        if attempt < attempts:
            sleep(backoff * attempt)
    return status, body, code, attempts


def replayed(answers: list[tuple[int, int | None, str | None, str | None]]) -> Transport:
    """A transport that gives recorded answers (attempt, status, failure, body): the n-th call gets attempt n.

    A call without a record finds no connection.
    """
    recorded, calls = {attempt: answer for attempt, *answer in answers}, itertools.count(1)

    def transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
        status, failure, body = recorded.get(next(calls), (None, "connection", None))
        if failure:
            raise (TimeoutError if failure == "timeout" else ConnectionError)(failure)
        return status, body

    return transport


def fetch_json(requests: DataFrame, url_column: str = "url", key_column: str = "request_id",
               api_key_env: str | None = None, concurrency: int = 8, timeout: float = 30.0,
               attempts: int = 3, transport: Transport | None = None, recorded: DataFrame | None = None) -> DataFrame:
    """Fetch every request's URL on the executors: request id, status, body, error code, attempts.

    An address that several requests name is fetched once. ``concurrency`` partitions
    bound the requests in flight. An API key named by ``api_key_env`` is sent as a
    bearer token and never appears in output. With ``recorded`` answers (url, attempt,
    status, failure, body) nothing is sent: they are replayed, without waiting, as the calls would have met them.
    """
    headers = {"Accept": "application/json"}
    if api_key_env:
        key = os.environ.get(api_key_env)
        if not key:
            raise QuarryError("api_key_missing", variable=api_key_env)
        headers["Authorization"] = f"Bearer {key}"
    live, replay = transport or urllib_transport, recorded is not None

    def run(batches):
        for pdf in batches:
            out = []
            for url, answers in zip(pdf["url"], pdf["answers"]):
                if replay:
                    own = [(a["attempt"], a["status"], a["failure"], a["body"]) for a in (() if answers is None else answers)]
                    out.append((url, *fetch_one(url, headers, replayed(own), timeout, attempts, backoff=0)))
                else:
                    out.append((url, *fetch_one(url, headers, live, timeout, attempts)))
            yield pd.DataFrame(out, columns=["url", "status", "body", "error_code", "attempts"]).astype({"status": "Int32"})

    kind = "array<struct<attempt: int, status: int, failure: string, body: string>>"
    addresses = requests.select(F.col(url_column).alias("url")).distinct()
    if recorded is None:
        addresses = addresses.withColumn("answers", F.lit(None).cast(kind)).repartition(concurrency)
    else:
        # Calls beyond the last attempt never happen, so the list of an address is short.
        met = recorded.where(F.col("attempt") <= attempts).groupBy("url").agg(
            F.collect_set(F.struct("attempt", "status", "failure", "body")).cast(kind).alias("answers"))
        addresses = addresses.join(met, "url", "left")
    # Stored, so that no later step sends a request again.
    fetched = materialize(addresses.mapInPandas(run, "url string, status int, body string, error_code string, attempts int"))
    asked = requests.select(key_column, F.col(url_column).alias("_url"))
    return asked.join(fetched, asked["_url"].eqNullSafe(fetched["url"]), "left").select(
        key_column, "status", "body", "error_code", "attempts")


# -- SQL over files ---------------------------------------------------------------------

_PLACEHOLDER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")
_STRINGS = re.compile(r"'(?:[^']|'')*'")


def placeholders(query: str) -> set[str]:
    """Names of ``:name`` placeholders outside string literals (``::`` casts excluded)."""
    return set(_PLACEHOLDER.findall(_STRINGS.sub("''", query)))


def sql_over_files(spark: SparkSession, base_dir: str, query: str, parameters: dict | None = None,
                   tables=("quotes", "indicators", "assets", "series")) -> DataFrame:
    """Run SQL with named parameters over the warehouse Parquet tables.

    The tables become temporary views under their own names. Every
    placeholder needs a value; a missing one fails before any data is read.
    """
    parameters = dict(parameters or {})
    missing = sorted(placeholders(query) - set(parameters))
    if missing:
        raise QuarryError("sql_missing_parameter", parameters=",".join(missing))
    for name in tables:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark.sql(query, args=parameters)
