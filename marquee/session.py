"""Session helpers: building a session with the settings the jobs expect, and
finding the shared folder for staged tables and streaming checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int = 2000, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with AQE on, UTC time and no web UI.

    The default of 2000 shuffle partitions suits a large cluster: a shuffle
    of the full title table gets partitions of about the advisory size, and
    adaptive execution coalesces the many small shuffles back down and splits
    skewed join partitions. Local runs pass a number near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Pages and response bodies are large strings: bound Python batches by
        # bytes as well as rows, so 10,000 pages never make one 200 MB batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        # The lookup jobs have side effects; a speculative copy would repeat requests.
        "spark.speculation": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staged tables and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage; jobs never fall back to a machine-local
    temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running "
        "jobs that stage tables or keep streaming checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
