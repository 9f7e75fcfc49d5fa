"""Delimited text and JSON readers with coded errors.

The readers are Spark's own; what this module adds is the checks a user of
a loader expects, each with its own error code: a missing path, an empty
file, bytes that are not valid in the declared encoding, rows whose field
count differs from the header, lines that are not JSON objects. Every check
is a distributed scan that stops at the first offending row.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import QuarryError
from ..session import run_dir
from .sinks import file_size, path_exists

_CORRUPT = "_corrupt_record"


def _as_list(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _check_paths(spark: SparkSession, paths: list[str], code_prefix: str) -> None:
    if not paths:
        raise QuarryError(f"{code_prefix}_no_path")
    for p in paths:
        if not path_exists(spark, p):
            raise QuarryError(f"{code_prefix}_path_not_found", path=p)
        if file_size(spark, p) == 0:
            raise QuarryError(f"{code_prefix}_empty_file", path=p)


def _read_lines(spark: SparkSession, paths: list[str], encoding: str, **options) -> DataFrame:
    """value, file, start (of the part of the file that one task reads) and at (the line's place in that task)."""
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.options(encoding=encoding, **options).text(paths).select(
        "value", F.input_file_name().alias("file"), F.input_file_block_start().alias("start"), at.alias("at"))


def _odd_quotes(sep: str) -> Column:
    """Whether a quoted field begins or ends in a line without its other end.

    A quote between two ordinary characters is text of an unquoted field.
    """
    edge = f'[^"\\r{re.escape(sep)}]'
    return F.regexp_count("value", F.lit(f'(?<!{edge})"|"(?!{edge})')) % 2 == 1


def _survey(spark: SparkSession, paths: list[str], encoding: str, sep: str) -> Row:
    """One pass over the text: files with lines, whether every line is a row, whether all headers are equal, a file with broken bytes.

    Only numbers are grouped by file, no text.
    """
    lines = _read_lines(spark, paths, encoding)
    # The first line of a file has the least place; its hash stands in the lower digits.
    head = lambda seed: F.min(F.when(F.col("start") == 0, F.shiftleft("at", 30).bitwiseOR(
        F.xxhash64("value", F.lit(seed)).bitwiseAND(F.lit((1 << 30) - 1))))).bitwiseAND(F.lit((1 << 30) - 1))
    spans = _odd_quotes(sep) | F.col("value").rlike("^\\s+$")
    files = lines.groupBy("file").agg(head(1).alias("head"), head(2).alias("head2"), F.max(spans).alias("spans"),
                                      F.max(~F.is_valid_utf8("value")).alias("broken"))
    return files.agg(F.count("*").alias("files"), (F.min("head") == F.max("head")).alias("same"), (F.min("head2") == F.max("head2")).alias("same2"),
                     F.max("spans").alias("spans"), F.min(F.when(F.col("broken"), F.col("file"))).alias("broken")).first()


def _records(spark: SparkSession, paths: list[str], encoding: str, sep: str) -> DataFrame:
    """file, first (whether it is the file's first) and value (all lines) of every CSV record.

    Files are read in parts. Each line is stored with the number of lines before it in its part
    that open or close a quoted field. Added up over the parts of a file, this number is odd
    within a field. Lines outside are records of their own, so only those of broken fields are brought together.
    """
    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, line, before = None, 0, 0
        for frame in frames:
            for key, rows in frame.groupby(["file", "start"], sort=False):
                if key != part:
                    part, line, before = key, 0, 0
                toggles = before + rows["odd"].cumsum()
                yield rows.assign(line=range(line, line + len(rows)), before=toggles - rows["odd"])
                line, before = line + len(rows), toggles.iloc[-1]

    text = _read_lines(spark, paths, encoding, lineSep="\n").select("file", "start", _odd_quotes(sep).cast("long").alias("odd"), "value")
    stored = f"{run_dir(spark, 'csv-lines')}"
    text.mapInPandas(number, "file string, start long, line long, before long, odd long, value string").write.parquet(stored)
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.sum("odd").alias("odds")).select(
        "file", "start", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("shift"))
    placed = lines.join(parts, ["file", "start"]).withColumn("before", F.col("before") + F.col("shift"))
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    first = (F.col("start") == 0) & (F.col("line") == 0)
    joined = (placed.where(~alone).groupBy("file", F.floor(F.col("before") / 2))
              .agg(F.max(first).alias("first"), F.sort_array(F.collect_list(F.struct("start", "line", "value"))).alias("lines"))
              .select("file", "first", F.array_join("lines.value", "\n").alias("value")))
    records = placed.where(alone).select("file", first.alias("first"), "value").union(joined)
    return records.withColumn("value", F.regexp_replace("value", "\r$", "")).where("value <> ''")


def _plain_path(address: str) -> str:
    """The path behind a file's address, in which Spark encodes blanks, accents and per cent signs."""
    return unquote(address)


def scan_csv(spark: SparkSession, paths, sep: str = ",", encoding: str = "UTF-8",
             decimal: str = ".", header: bool = True) -> DataFrame:
    """Read delimited text files with a header; every value is text, empty fields are null.

    Large files are read by many tasks, also where quoted fields hold line breaks.
    Errors: ``csv_path_not_found``, ``csv_empty_file``, ``csv_bad_encoding``
    (bytes that are not valid UTF-8 when UTF-8 is declared),
    ``csv_ragged_rows`` (a row with another field count than the header) and
    ``csv_different_columns`` (files whose headers name other columns). Files with
    the same columns in another order are matched by name.
    With ``decimal=","`` values stay text for ``parse_number``.
    """
    paths = _as_list(paths)
    _check_paths(spark, paths, "csv")
    found = _survey(spark, paths, encoding, sep)
    # Spark reads nothing from an empty file, so it has no line.
    if len(spark.read.text(paths).inputFiles()) > found["files"]:
        raise QuarryError("csv_empty_file", path=",".join(paths))
    if found["broken"] and encoding.replace("-", "").upper() == "UTF8":
        raise QuarryError("csv_bad_encoding", path=_plain_path(found["broken"]))
    options = {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": _CORRUPT}
    if not found["spans"] and (found["same"] and found["same2"] or not header):
        columns = spark.read.options(**options, header=header, encoding=encoding).csv(paths).columns
        rows = spark.read.options(**options, header=header, encoding=encoding)
        # Spark only counts the fields of a row when it reads all of them.
        _check_fields(rows.schema(_text_schema(columns)).option("columnPruning", False).csv(paths))
        return rows.schema(_text_schema(columns)).csv(paths).drop(_CORRUPT)
    records = _records(spark, paths, encoding, sep)
    heads = records.where("first").select("file", F.col("value").alias("head"))
    names = {r["head"]: next(csv.reader(io.StringIO(r["head"]), delimiter=sep)) for r in heads.select("head").distinct().collect()}
    if not header:
        names = {None: [f"_c{i}" for i in range(len(next(iter(names.values()))))]}
    if len({frozenset(columns) for columns in names.values()}) > 1:
        raise QuarryError("csv_different_columns", path=",".join(paths))
    parts = []
    for head, columns in names.items():
        own = records if len(names) == 1 else records.join(heads.where(F.col("head") == head), "file", "left_semi")
        fields = ", ".join(f"_{i} STRING" for i in range(len(columns)))
        parsed = F.from_csv("value", f"{fields}, {_CORRUPT} STRING", options | {"multiLine": "true"})
        rows = (own.where("NOT first") if header else own).select(parsed.alias("row")).select("row.*")
        _check_fields(rows)
        parts.append(rows.drop(_CORRUPT).toDF(*columns))
    return reduce(DataFrame.unionByName, parts)


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*columns, _CORRUPT]])


def _check_fields(rows: DataFrame) -> None:
    """Fail if Spark marked any row as having more or fewer fields than the header."""
    ragged = rows.where(F.col(_CORRUPT).isNotNull()).limit(1).collect()
    if ragged:
        raise QuarryError("csv_ragged_rows", sample=ragged[0][_CORRUPT][:200])


def scan_json_lines(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read JSON Lines: one object per non-blank line, missing keys as null.

    A non-blank line that is not a JSON object fails with
    ``json_lines_bad_line`` naming the file and its 1-based line number.
    """
    paths = _as_list(paths)
    _check_paths(spark, paths, "json")
    lines = spark.read.text(paths).select("value", F.input_file_name().alias("_file"))
    text = F.trim(F.col("value"))
    nonblank = lines.where(text != "")
    bad = nonblank.where(F.try_parse_json(text).isNull()
                         | F.json_object_keys(text).isNull()).limit(1).collect()
    if bad:
        raise QuarryError("json_lines_bad_line", file=bad[0]["_file"],
                          line=_line_number(spark, bad[0]["_file"], bad[0]["value"]))
    return nonblank.select(F.from_json(text, schema).alias("r")).select("r.*")


def _line_number(spark: SparkSession, file: str, value: str) -> int:
    """1-based number of the first line of ``file`` equal to ``value`` (error path only)."""
    indexed = spark.read.text(file).rdd.map(lambda r: r[0]).zipWithIndex()
    hit = indexed.filter(lambda p: p[0] == value).map(lambda p: p[1]).take(1)
    return int(hit[0]) + 1 if hit else -1


def scan_json(spark: SparkSession, paths, schema: T.StructType | None = None,
              records_path: str | None = None, flatten: bool = True) -> DataFrame:
    """Read JSON documents (one per file): a record array, one object, or records at a path.

    Nested objects become ``parent.child`` columns unless ``flatten`` is off.
    A file that is JSON Lines rather than one document fails with
    ``json_use_lines_mode``; a document that is not JSON with ``json_invalid``.
    """
    from ..operators.reshape import extract_records, flatten_records
    paths = _as_list(paths)
    _check_paths(spark, paths, "json")
    docs = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("request_id"),
                                                          F.col("value").alias("body"))
    lines = F.filter(F.split(F.trim(F.col("body")), "\n"), lambda x: F.trim(x) != "")
    as_lines = (F.size(lines) > 1) & F.forall(lines, lambda x: F.try_parse_json(x).isNotNull())
    broken = docs.select("request_id", as_lines.alias("lines"),
                         F.try_parse_json(F.col("body")).isNull().alias("invalid")) \
        .where(F.col("lines") | F.col("invalid")).limit(1).collect()
    if broken:
        code = "json_use_lines_mode" if broken[0]["lines"] else "json_invalid"
        raise QuarryError(code, path=broken[0]["request_id"])
    if records_path:
        recs = extract_records(docs, records_path)
    else:
        arr = F.from_json(F.col("body"), "array<string>")
        recs = docs.select("request_id", F.explode(
            F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("body")))).alias("record"),
            F.lit(None).cast("string").alias("error_code"))
    errors = recs.where(F.col("error_code").isNotNull()).limit(1).collect()
    if errors:
        raise QuarryError(f"json_{errors[0]['error_code']}", path=errors[0]["request_id"])
    records = recs.select("record")
    if schema is None:
        schema = spark.read.json(records.rdd.map(lambda r: r[0])).schema
    out = records.select(F.from_json("record", schema).alias("r")).select("r.*")
    return flatten_records(out) if flatten else out


def union_files(spark: SparkSession, paths, schema: T.StructType, fmt: str = "csv",
                **options) -> DataFrame:
    """UNION ALL by column name of the files that exist; ``union_no_files`` when none does.

    Columns a file lacks are null; every column is cast to ``schema``.
    """
    existing = [p for p in _as_list(paths) if path_exists(spark, p)]
    if not existing:
        raise QuarryError("union_no_files", path=",".join(_as_list(paths)))
    out = None
    for p in existing:
        part = spark.read.options(header=True, **options).format(fmt).load(p)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])
