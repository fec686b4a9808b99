"""Contiguous shards of nearly equal byte size from global prefix sums.

Documents are laid end to end in the order of their id. Sorted partitions sum
their own bytes, the partition totals give each partition its global offset,
and the line is cut at equal distances. Only ids, sizes and checksums are
shuffled; the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

KEY = ["doc_id", "text_crc32", "size"]


def _key() -> list:
    return [F.col("doc_id"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")]


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted rows their partition, and the rows and bytes before them within it."""
    rows = size = 0
    part = TaskContext.get().partitionId()
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        before = size + np.cumsum(sizes) - sizes
        columns = [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)),
                   pa.array(np.arange(rows, rows + len(sizes), dtype=np.int64)), pa.array(before.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "row", "before"])
        rows, size = rows + len(sizes), size + int(sizes.sum())


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, text_crc32, size, shard, row`` with the global row number."""
    rows = docs.select(*_key())
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = stored(rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).mapInArrow(
        _running, f"doc_id {kind}, text_crc32 long, size long, part int, row long, before long"), "ordered")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rows_ahead"),
        F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    middle = 2 * (F.col("bytes_ahead") + F.col("before")) + F.col("size")
    return rows.join(F.broadcast(offsets), "part").select(
        *KEY, F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard"),
        (F.col("rows_ahead") + F.col("row")).alias("row"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard of every row of ``docs(doc_id, text)`` and its place in it.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A size
    is the text's UTF-8 bytes plus one (null: one). Rows are ordered by id (null
    first), checksum and size; equal rows are interchangeable. Shards differ from
    an equal part by less than the document at each end. ``slot`` counts from 0
    without gaps. The law ``bytes`` promises nothing about growing the number of
    shards, so ``grown_shard`` is null. An empty table gives no rows.
    """
    placed = _placed(docs, shards)
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # at most `shards` rows
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def with_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with all its columns and ``shard``, which replaces a column of that name.

    The first row of each shard is looked up once; every document then finds its
    shard by comparing itself with those few keys, so texts are not shuffled.
    Equal rows at a cut stay together.
    """
    starts = _placed(docs, shards).groupBy("shard").agg(F.min(F.struct(*KEY)).alias("key")).orderBy("shard").collect()
    kinds = dict(docs.select(*_key()).dtypes)
    shard = F.lit(starts[0].shard if starts else 0)
    for start in starts[1:]:
        first = F.struct(*(F.lit(start.key[name]).cast(kinds[name]).alias(name) for name in KEY))
        shard = F.when(F.struct(*_key()) >= first, F.lit(start.shard)).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def document_shards(spark, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
