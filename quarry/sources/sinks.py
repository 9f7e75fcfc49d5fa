"""Sinks: Parquet and CSV writers.

Files are written by the executors in parallel. Where a single file is
required (a CSV export), the part files are concatenated afterwards as bytes
through the Hadoop file system, which works the same on a local disk, HDFS
or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm, conf


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _, _ = _fs(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    fs, p, _, _ = _fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        return sum(int(s.getLen()) for s in fs.listStatus(p) if s.isFile())
    return int(status.getLen())


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", mode: str = "overwrite",
                  partition_by=None) -> None:
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as one UTF-8 CSV file with a header line and no index column.

    Executors format the rows in parallel into part files (in partition
    order, so a sorted frame stays sorted); the parts are then joined as
    bytes behind one header line. Returns the file path.
    """
    spark = df.sparkSession
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (df.write.mode("overwrite").option("header", False).option("sep", sep).option("encoding", "UTF-8")
       .option("quoteAll", False).option("escape", '"').option("nullValue", "")
       .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("ignoreTrailingWhiteSpace", False).csv(parts_dir))
    fs, out_path, jvm, conf = _fs(spark, path)
    names = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))
             if s.getPath().getName().startswith("part-")]
    names.sort(key=lambda p: p.getName())
    out = fs.create(out_path, True)
    try:
        header = sep.join(_quote(c, sep) for c in df.columns) + "\n"
        out.write(bytearray(header.encode("utf-8")))
        for part in names:
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts_dir), True)
    return path


def _quote(text: str, sep: str) -> str:
    if any(ch in text for ch in (sep, '"', "\n", "\r")):
        return '"' + text.replace('"', '""') + '"'
    return text
