"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from marquee.session import run_dir

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` below ``spark.checkpoint.dir`` and read them back.

    Later steps read the files, so a lost executor costs a reread and never a
    second computation, and ids drawn while writing stay as they were drawn.
    """
    spark = rows.sparkSession
    path = run_dir(spark, name)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned, once no later step reads them."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
