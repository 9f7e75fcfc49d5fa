"""Tables that change together.

A set of tables lies under one root. Every publication writes all of them to a new
folder and then replaces the small file ``CURRENT``, which names that folder, in one
atomic step. Readers follow the file, so they see all old tables or all new ones,
also when a publication fails or is stopped half-way. Former versions stay until
their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..errors import QuarryError

POINTER = "CURRENT"


def _files(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    return hadoop, place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current(spark: SparkSession, root: str) -> str | None:
    """The folder of the published version, or None before the first one."""
    _, pointer, files = _files(spark, f"{root}/{POINTER}")
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return f"{root}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def _point_to(spark: SparkSession, root: str, version: str) -> None:
    hadoop, new, files = _files(spark, f"{root}/.{version}")
    out = files.create(new, True)
    try:
        out.write(bytearray(version.encode()))
    finally:
        out.close()
    kinds = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    kinds[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    target = files.makeQualified(hadoop.Path(f"{root}/{POINTER}"))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), target, kinds)


def publish(tables: dict[str, DataFrame], root: str, compression: str = "zstd") -> str:
    """Replace all ``tables`` under ``root`` at once. Returns the folder of the new version.

    A table may be computed from the version that it replaces.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"version-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.option("compression", compression).parquet(f"{root}/{version}/{name}")
    _point_to(spark, root, version)
    return f"{root}/{version}"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the published version; ``not_published`` before the first one."""
    folder = current(spark, root)
    if folder is None:
        raise QuarryError("not_published", path=root)
    return spark.read.parquet(f"{folder}/{name}")
