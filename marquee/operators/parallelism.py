"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame) -> DataFrame:
    """Spread a table that is stored as a single file over the cluster's cores.

    Decoding JSON bodies and parsing HTML pages cost far more CPU than reading
    them, and one file can be a single scan split, which would leave one task
    doing all the work. At most one file's bytes are moved. Tables of several
    files are worked on where they are read, and so are streams. The file list
    alone decides, so building the plan runs no job.
    """
    if rows.isStreaming or len(rows.inputFiles()) != 1:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
