"""Mix sources to target weights by balanced (cube) sampling.

A source whose target is ``r`` times its size gives every document ``floor(r)``
copies, and one more with probability ``frac(r)``. The cube method draws that
last copy: while more documents are undecided than there are constraints, it
moves their probabilities within the constraints' null space until one of them
reaches 0 or 1, so the totals of words and of documents stay exactly as
expected. Blocks of documents do this side by side; each leaves at most two
undecided documents, which meet in new blocks until one small landing problem is
left for each source.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import WORD_PATTERN

BLOCK_UNITS = 16_384
LANDING_UNITS = 256
_NEAR = 1e-9


def _size():
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, a table with one row for each source.

    Sources take ``weights`` in turn, ordered by name (null last), and split
    ``share`` times the total by weight. No target exceeds ``most`` times its
    source; what a source can't take goes to the others by weight. With sources
    ordered by their limit for each unit of weight, the level at which the rest
    fill up evenly follows from running sums.
    """
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("int")
    rows = sizes.withColumn("number", number).withColumn(
        "weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights))).withColumn(
        "limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    every = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) * float(share) - full) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    filled = F.least("limit", F.max("level").over(every) * F.col("weight"))
    return rows.withColumn("target", F.coalesce(filled, "limit")).drop("weight", "limit", "level")


def flight(chances: list[float], rows: list[int], words: list[int], rng: random.Random) -> list[float]:
    """Decide all but at most two of the units, keeping the expected rows and words."""
    chances, window, following = list(chances), [], iter(range(len(chances)))
    while True:
        window = [i for i in window if _NEAR < chances[i] < 1 - _NEAR]
        for i in following:
            if _NEAR < chances[i] < 1 - _NEAR:
                window.append(i)
                if len(window) == 3:
                    break
        if len(window) < 3:
            return [round(p) if p <= _NEAR or p >= 1 - _NEAR else p for p in chances]
        a, b, c = window
        move = (rows[b] * words[c] - rows[c] * words[b], rows[c] * words[a] - rows[a] * words[c],
                rows[a] * words[b] - rows[b] * words[a])
        if not any(move):
            move = (rows[b], -rows[a], 0)
        up = min(((1 - chances[i]) / m if m > 0 else chances[i] / -m) for i, m in zip(window, move, strict=True) if m)
        down = min((chances[i] / m if m > 0 else (1 - chances[i]) / -m) for i, m in zip(window, move, strict=True) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(window, move, strict=True):
            chances[i] += step * m


def landing(chances: list[float], words: Sequence[int], expected: float, rng: random.Random) -> np.ndarray:
    """Decide the last units by chance, then flip or swap a few units while the words come nearer to the expected."""
    taken = np.array([p if p in (0, 1) else rng.random() < p for p in chances], float)
    pool = np.arange(min(len(taken), LANDING_UNITS))
    size = np.asarray(words, float)[pool]
    excess = float(np.dot(taken, np.asarray(words, float))) - expected
    for _ in range(LANDING_UNITS):
        change = np.where(taken[pool] == 1, -size, size)
        pairs = change[:, None] + change[None, :]
        pairs[taken[pool][:, None] == taken[pool][None, :]] = np.inf
        np.fill_diagonal(pairs, change)
        a, b = np.unravel_index(np.argmin(np.abs(excess + pairs)), pairs.shape)
        if abs(excess + pairs[a, b]) >= abs(excess) - 0.5:
            break
        excess += pairs[a, b]
        for i in {int(a), int(b)}:
            taken[pool[i]] = 1 - taken[pool[i]]
    return taken


def _drawn(last: bool, seed: int):
    def draw(units: pa.Table) -> pa.Table:
        units = units.sort_by([("place", "ascending"), ("size", "ascending"), ("doc_id", "ascending")])
        rng = random.Random(f"{seed} {units['number'][0]} {units['block'][0]}")
        rows, before = units["rows"].to_pylist(), units["chance"].to_pylist()
        words = [size * n for size, n in zip(units["size"].to_pylist(), rows, strict=True)]
        chances = flight(before, rows, words, rng)
        if last:
            chances = landing(chances, words, float(np.dot(before, words)), rng)
        at = units.schema.get_field_index("chance")
        return units.set_column(at, "chance", pa.array(np.asarray(chances, float)))
    return draw


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
            seed: int = 0) -> DataFrame:
    """How many copies of each document a mixture takes.

    Takes ``doc_id, text, source``. Returns ``doc_id, source, size, source_size,
    target, rows, copies`` for each distinct ``doc_id, source, size``; ``rows``
    tells how many input rows share them, and all get the same ``copies`` (0 to
    ``most``). A size counts words (null text: 0). Rows without a source form one.
    Equal inputs and seeds give equal mixtures, however the rows are dealt out.
    """
    units = stored(docs.select("doc_id", "source", _size().alias("size")).groupBy("source", "doc_id", "size")
                   .agg(F.count("*").alias("rows")), "units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    waits = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "units") < LANDING_UNITS
    ready = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "rows", "number", F.xxhash64(F.lit(seed), "doc_id", "size").alias("place"),
        F.floor(rate + _NEAR).cast("int").alias("base"), F.greatest(F.lit(0.0), rate - F.floor(rate + _NEAR)).alias("chance"),
        waits.alias("waits"), "units", F.lit(-1).cast("long").alias("block"))

    still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, rest, largest = ready.where(~still_open), ready.where(still_open), targets.agg(F.max("units")).first()[0] or 0
    while largest > BLOCK_UNITS:
        blocks = F.ceil(F.col("units") / BLOCK_UNITS)
        rest = rest.withColumn("block", F.when(F.col("waits") | (blocks == 1), -1).otherwise(F.pmod("place", blocks)).cast("long"))
        drawn = stored(rest.where("block >= 0").groupBy("number", "block").applyInArrow(_drawn(False, seed), rest.schema)
                       .withColumn("units", 2 * blocks), "flight")
        decided, rest = decided.union(drawn.where(~still_open)), rest.where("block < 0").union(drawn.where(still_open))
        largest = 2 * -(-largest // BLOCK_UNITS)
    landed = rest.withColumn("block", F.lit(-1).cast("long")).groupBy("number").applyInArrow(_drawn(True, seed), ready.schema)
    return decided.union(landed).join(targets.drop("units"), "number").select(
        "doc_id", "source", "size", "source_size", "target", "rows", (F.col("base") + F.col("chance")).cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as ``mixture`` takes it."""
    taken = mixture(docs, **settings).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("_unit"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    # The key is a column of its own, so that sorting by it doesn't count words again.
    rows = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", "source", _size().alias("size")).alias("_unit"))
    return rows.join(taken, "_unit").select("_row.*")


def mixed_documents(spark, tables: str) -> DataFrame:
    """The words that a weighted mixture of all sources takes from each document."""
    mixed = mixture(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
