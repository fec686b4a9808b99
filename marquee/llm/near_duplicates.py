"""Near-duplicate documents by MinHash, banding and connected components.

1. One pass over the texts sketches each document's set of word shingles:
   256 universal-hash minima, kept as 42 band values of six minima each and as
   one bit per minimum. Documents with equal sets form one class, and only
   classes take part from here on.
2. Classes that share a band value meet in a bucket. Each class first tries its
   most similar bucket leader; a link counts only if the full shingle sets
   confirm it. Those still apart then try the members with most links so far.
   Connected components of these links merge nearly all groups.
3. Within buckets that still hold several components, members of different
   components are compared, each pair in the first bucket that it shares, by
   signature bits and by parity bits. The latter say for each of 1,024 parts of
   the hash space whether a set has an odd number of shingles there. Two sets
   differ in at least as many shingles as parity bits, so this rules out pairs
   just under the limit and never a link. The pairs left are confirmed on full
   sets. So no group is expanded into all its pairs, and no link between two
   components is left out.

A pair at a similarity of exactly 0.8 shares no bucket with a probability of
3 in a million, and fails the bit comparison with one of about 7 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import stored
from marquee.llm.words import chunks, mixed, shingle_sets

HASHES, BAND_ROWS = 256, 6
BANDS = HASHES // BAND_ROWS
MOST_DIFFERENT_BITS = 48
PARITY_BITS = 1024
LEADER_ROUNDS = 2
BROADCAST_ROWS = 2_000_000

_draw = np.random.default_rng(20240101)
_FACTORS = (_draw.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, np.uint32)[:, None]
_BAND_NUMBERS = np.arange(1, BANDS + 1, dtype=np.uint64)

SKETCH = "n_shingles long, class binary, b0 long, b1 long, b2 long, b3 long, bands array<long>, parity array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set of shingle hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = None
    for start in range(0, len(values), 1024):
        part = (values[start:start + 1024] * _FACTORS + _SHIFTS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def band_values(least: np.ndarray) -> np.ndarray:
    total = _BAND_NUMBERS.copy()
    for column in least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        total = mixed(total) + column
    return mixed(total).view(np.int64)


def signature_bits(least: np.ndarray) -> np.ndarray:
    """One bit of each minimum. It is mixed first: the lowest bits of all hashes of a shingle hang together."""
    return np.packbits((mixed(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _lists(rows: list) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate(rows).astype(np.int64))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash space, whether it holds an odd number of the shingles."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketches(k: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sizes, names, bits, bands, parity = [], [], [], [], []
                for shingles in shingle_sets(part.column("text"), k):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        names.append(None), bits.append([0] * 4), bands.append([]), parity.append([])
                        continue
                    least = minima(shingles)
                    names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bits.append(signature_bits(least))
                    bands.append(band_values(least))
                    parity.append(parity_bits(shingles))
                bits = np.asarray(bits, np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()),
                     pa.array(names, pa.binary()), *(pa.array(bits[:, j].copy()) for j in range(4)),
                     _lists(bands), _lists(parity)],
                    ["doc_id", "text_hash", "n_shingles", "class", "b0", "b1", "b2", "b3", "bands", "parity"])
    return sketch


def _full_sets(k: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = list(shingle_sets(part.column("text"), k))
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))],
                    ["id", "shingles"])
    return full


def _alike(a: str, b: str, percent: int):
    """Whether two sketches leave room for the wanted similarity: set sizes, then signature bits."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (small * 100 >= large * percent) & (_different_bits(a, b) <= MOST_DIFFERENT_BITS)


def _different_bits(a: str, b: str):
    return sum((F.bit_count(F.col(f"{a}.b{j}").bitwiseXOR(F.col(f"{b}.b{j}"))) for j in range(4)), F.lit(0))


def _near_enough(a: str, b: str, percent: int):
    """Whether parity bits leave room for the wanted similarity; true for every pair that has it."""
    different = sum((F.bit_count(F.col(f"{a}.parity")[j].bitwiseXOR(F.col(f"{b}.parity")[j])) for j in range(PARITY_BITS // 64)), F.lit(0))
    return different * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)


def _confirmed(pairs: DataFrame, texts: DataFrame, classes: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of the class pairs ``u, v`` whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    wanted = stored(classes.join(wanted, "id").select("id", "rep"), "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = texts.join(wanted, (F.col("text_hash") == F.col("rep.text_hash")) & F.col("doc_id").eqNullSafe(F.col("rep.doc_id")))
    sets = stored(found.select("id", "text").mapInArrow(_full_sets(k), "id long, shingles array<long>")
                  .dropDuplicates(["id"]), "shingles")
    both = (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v"))
    shared = F.size(F.array_intersect("a", "b"))
    return (both.select("u", "v", shared.alias("shared"), (F.size("a") + F.size("b")).alias("total"))
            .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("u", "v"))


def _grouped(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, first`` for each row; ``first`` is the first row of its group, null without words."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(texts.mapInArrow(_sketches(k), f"doc_id {doc_type}, text_hash long, {SKETCH}"), "sketches")
    classes = stored(
        sketches.where("class is not null").groupBy("class").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("rep"), F.first("n_shingles").alias("n"),
            *(F.first(f"b{j}").alias(f"b{j}") for j in range(4)), F.first("bands").alias("bands"),
            F.first("parity").alias("parity"))
        .withColumn("id", F.monotonically_increasing_id()), "classes")

    in_buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    members = stored(in_buckets.join(shared, "bucket").join(
        classes.select("id", "n", "b0", "b1", "b2", "b3"), "id"), "members")

    sketch = ["id", "component", "n", "b0", "b1", "b2", "b3"]
    links, labelled = None, members.withColumns({"component": F.col("id"), "links": F.lit(0).cast("long")})
    for _ in range(LEADER_ROUNDS):
        leaders = labelled.groupBy("bucket").agg(
            F.min(F.struct((-F.col("links")).alias("hub"), F.xxhash64("bucket", "id").alias("at"), *sketch)).alias("l")).select("bucket", "l.*")
        tried = (labelled.alias("m").join(leaders.alias("l"), "bucket")
                 .where((F.col("m.component") != F.col("l.component")) & _alike("m", "l", percent))
                 .groupBy(F.col("m.id").alias("u")).agg(F.min(F.struct(_different_bits("m", "l").alias("bits"), "l.id")).alias("best"))
                 .select("u", F.col("best.id").alias("v")))
        found = _confirmed(tried, texts, classes, k, percent)
        links = stored(links.union(found) if links else found, "links")
        groups = connected_components(links)
        degrees = links.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
        labelled = stored(members.join(groups.withColumnRenamed("node", "id"), "id", "left").join(degrees, "id", "left").withColumns(
            {"component": F.coalesce("component", "id"), "links": F.coalesce("links", F.lit(0))}), "members")

    mixed_buckets = (labelled.groupBy("bucket", "component").agg(F.count("*").alias("members"))
                     .groupBy("bucket").agg(F.max(F.struct("members", "component")).alias("top"), F.count("*").alias("parts"))
                     .where("parts > 1").select("bucket", F.col("top.component").alias("top")))
    apart = stored(labelled.join(mixed_buckets, "bucket").join(classes.select("id", "bands", "parity"), "id"), "apart")
    across = (apart.where("component != top").alias("a").join(apart.alias("b"), "bucket")
              .where((F.col("a.component") != F.col("b.component"))
                     & ((F.col("b.component") == F.col("b.top")) | (F.col("a.id") < F.col("b.id")))
                     & _alike("a", "b", percent) & _near_enough("a", "b", percent)
                     & (F.array_intersect("a.bands", "b.bands")[0] == F.col("bucket")))
              .select(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")))
    # One link between two components is as good as many.
    component = labelled.select("id", "component").distinct()
    joined = (_confirmed(across, texts, classes, k, percent).join(component.withColumnsRenamed({"id": "u", "component": "a"}), "u")
              .join(component.withColumnsRenamed({"id": "v", "component": "b"}), "v").select("a", "b").distinct())
    groups = connected_components(links.union(joined))

    named = classes.select("class", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "class", F.coalesce("component", "id").alias("component"))
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "class").join(named, "class", "left")
    first = rows.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    return rows.join(first, "component", "left").drop("class", "component")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``k``-word shingle sets are at least ``percent`` % similar (Jaccard).

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: ``doc_id, n_shingles, component_id, kept``. ``component_id`` is
    the smallest ``doc_id`` that can be reached over links, and ``kept`` marks
    its row. Words are runs of non-white characters with A-Z lower-cased; a
    text of fewer than ``k`` words is one shingle.

    A text that is null or has no words is linked with nothing and kept.
    Repeated rows get the same result each. A row without ``doc_id`` takes part
    in links but names a component only (as null) if no member has an id.
    """
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, k, percent).select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with all their columns, one document of each near-duplicate group.

    Rows that repeat a ``doc_id`` with its text leave one row. Texts without words stay.
    """
    chosen = (F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                         & F.col("text_hash").eqNullSafe(F.col("first.text_hash"))))
    kept = stored(_grouped(docs, k, percent).where(chosen).groupBy(F.struct("doc_id", "text_hash").alias("_key"))
                  .agg(F.count("*").alias("times")), "kept")
    rows = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("_key"))
    rows = rows.join(kept, "_key", "left_semi").select("_row.*")
    return rows if kept.where("times > 1").isEmpty() else rows.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), k=2)
