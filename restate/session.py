"""Spark session defaults and the shared working folder for stateful jobs.

Jobs that keep state between runs (landed files, bronze tables, stream
progress, published tables) write under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``; it must be visible to every
executor (HDFS, S3, ABFS, GCS or a shared mount), never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from restate.files import qualified


def get_session(master: str = "local[*]", app_name: str = "restate",
                shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the library assumes.

    Session time zone is pinned to UTC so that zone-less listing times and
    UTC fetch times render the same everywhere; AQE re-plans joins and shuffle
    sizes at run time (small sides become broadcasts once measured, skewed
    partitions are split).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Split even small Parquet inputs across all cores; at cluster scale
        # maxPartitionBytes (128 MB) governs the splits instead.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Falls back to the directory given to ``SparkContext.setCheckpointDir``.
    Raises when neither is set: stateful jobs must not invent a local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None  # remote sessions expose no SparkContext
        if base:
            # setCheckpointDir appends a per-application folder; use its parent.
            base = base.rsplit("/", 1)[0]
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return qualified(spark, base).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/restate/{job}/{uuid.uuid4().hex}"


def session_key(spark: SparkSession) -> str:
    """A string that identifies the session's application (classic or remote)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(getattr(spark, "session_id", id(spark)))
