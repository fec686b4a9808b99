"""Writing stored tables: appends that bind by name, strict appends, staged
results and one-step replacement.

Tables are session-catalog tables over Parquet folders. A replacement writes
a complete new folder first and then points the table at it, so readers see
either the old table or the new one, never a partial write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table(spark: SparkSession, name: str, df: DataFrame, location: str, key: str | None = None, buckets: int = 256) -> None:
    """Write ``df`` to ``location`` and register it as table ``name``.

    With ``key`` the rows are stored in ``buckets`` by hash of that column and
    stay so through appends and replacements, so that joins on it need not
    shuffle the table; see :func:`like_buckets`.
    """
    if key:
        _write_buckets(df, name, location, key, buckets)
    else:
        df.write.mode("errorifexists").parquet(location)
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")


def _write_buckets(df: DataFrame, name: str, location: str, key: str, buckets: int) -> None:
    df.repartition(buckets, key).write.format("parquet").mode("errorifexists").bucketBy(buckets, key).sortBy(key).option(
        "path", location).saveAsTable(name)


def bucketing(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """The column and number of buckets that a table is stored by, or None."""
    facts = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()}
    return (facts["Bucket Columns"].strip("[]`"), int(facts["Num Buckets"])) if "Num Buckets" in facts else None


def like_buckets(rows: DataFrame, table: str, key: str) -> DataFrame:
    """``rows`` dealt like the buckets of ``table``, if it is stored by ``key``, to be joined with it where it lies."""
    stored_by = bucketing(rows.sparkSession, table)
    return rows.repartition(stored_by[1], key) if stored_by and stored_by[0] == key else rows


def _bind_by_name(df: DataFrame, target: DataFrame, strict: bool) -> DataFrame:
    """Select ``df``'s columns in the target's order; see :func:`_bound_columns`."""
    return df.select(*_bound_columns(df.columns, target, strict))


def _bound_columns(columns: list[str], target: DataFrame, strict: bool) -> list[Column]:
    """The target's columns in its order, taken from input ``columns`` matched ignoring case.

    Target columns the input lacks become typed nulls. An input column the
    target lacks is always an error; two input columns that differ only in
    case are an error too.
    """
    by_lower: dict[str, str] = {}
    for c in columns:
        if c.lower() in by_lower:
            raise ValueError(f"input columns collide ignoring case: {by_lower[c.lower()]!r}, {c!r}")
        by_lower[c.lower()] = c
    target_lower = {f.name.lower() for f in target.schema.fields}
    unknown = sorted(c for c in columns if c.lower() not in target_lower)
    if unknown:
        kind = "batch rejected" if strict else "cannot append"
        raise ValueError(f"{kind}: the table has no columns {unknown}")
    cols = []
    for f in target.schema.fields:
        source = by_lower.get(f.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def append_if_nonempty(spark: SparkSession, df: DataFrame, table: str) -> bool:
    """Append to ``table`` binding columns by name ignoring case; skip an empty input.

    Returns whether anything was written. The emptiness test reads one row.
    """
    target = spark.table(table)
    bound = _bind_by_name(df, target, strict=False)
    if bound.isEmpty():
        return False
    bound.write.mode("append").insertInto(table)
    return True


def append_or_create(spark: SparkSession, df: DataFrame, table: str, root: str) -> None:
    """Append to ``table``, which is created below ``root`` if it doesn't exist."""
    if spark.catalog.tableExists(table):
        append_if_nonempty(spark, df, table)
    else:
        create_table(spark, table, df, f"{root.rstrip('/')}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}")


def append_strict(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append a batch to ``table``; a column the table lacks rejects the whole batch
    before anything is written, naming the columns. Missing columns become null."""
    bound = _bind_by_name(df, spark.table(table), strict=True)
    bound.write.mode("append").insertInto(table)


def appender(spark: SparkSession, table: str, columns: list[str]) -> Callable[[DataFrame], None]:
    """An :func:`append_strict` for many small batches that all have ``columns``, bound to the table's once."""
    bound = _bound_columns(columns, spark.table(table), strict=True)
    return lambda df: df.select(*bound).write.mode("append").insertInto(table)


def stage(spark: SparkSession, df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to ``path`` and return the stored copy; with ``by``, in a folder for each value of that column.

    Side-effecting or nondeterministic plans (lookups, appends that change
    their own inputs) are evaluated exactly once this way, and the lineage of
    later steps starts at the stored files.
    """
    df.write.mode("errorifexists").parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The completely written folders that match ``pattern``, which may hold wildcards."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def stage_once(spark: SparkSession, compute: Callable[[], DataFrame], path: str,
               by: str | None = None) -> tuple[DataFrame, bool]:
    """Store what ``compute()`` gives below ``path``, unless an earlier run has; also returns whether it had.

    Every try writes a folder of its own and only complete ones count, so a run
    that stopped while it staged or committed its files is repeated in full.
    """
    done = finished(spark, f"{path}/attempt=*")
    if done:
        return spark.read.parquet(done[0]), True
    return stage(spark, compute(), f"{path}/attempt=a{uuid.uuid4().hex[:12]}", by), False


def replace_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Replace ``table``'s contents with ``df`` in one step; returns the new location.

    The new contents are written completely to a fresh folder under ``root``
    and the table is then re-pointed there with one catalog change. Earlier
    folders are left in place for readers that still hold them.
    """
    location = f"{root.rstrip('/')}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    exists = spark.catalog.tableExists(table)
    stored_by = bucketing(spark, table) if exists else None
    if stored_by:  # only a table can be written in buckets: a passing one, whose files stay when its name is dropped
        passing = f"{table}_{uuid.uuid4().hex[:12]}"
        _write_buckets(df, passing, location, *stored_by)
        spark.sql(f"DROP TABLE {_quote(passing)}")
    else:
        df.write.mode("errorifexists").parquet(location)
    if exists:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{location}'")
    return location


def append_evolving(spark: SparkSession, df: DataFrame, table: str) -> list[str]:
    """Append to ``table``, first adding any input column the table lacks.

    New columns are added with ``ALTER TABLE ... ADD COLUMNS``; rows stored
    before read them as null. Columns still bind by name ignoring case.
    Returns the names of the columns added.
    """
    target_lower = {f.name.lower() for f in spark.table(table).schema.fields}
    added = [f for f in df.schema.fields if f.name.lower() not in target_lower]
    if added:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({columns})")
        spark.catalog.refreshTable(table)
    append_strict(spark, df, table)
    return [f.name for f in added]
