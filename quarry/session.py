"""Session settings and the shared working folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry") -> SparkSession:
    """A session tuned for this library: AQE on, UI off, ANSI on."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without the setting gets a fresh private folder, which
    becomes its checkpoint folder too. A cluster session must name one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        from .errors import QuarryError
        raise QuarryError("checkpoint_dir_unset", master=master)
    path = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base.replace("file:", "", 1) if base.startswith("file:") else base,
                        f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small results that a job reads several times (such as one score
    row per ticker); a lost executor re-reads the files instead of re-running
    the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
