"""Mine hard negatives: vectors of other labels that score just under an anchor's nearest neighbours of its own label.

Anchors meet all other vectors in blocks. A block keeps only the best scores of
each anchor, since no others can be among the best of all. These scores are then
sorted by (anchor, falling score, id) and read as one stream, in which a positive
opens a window of scores and the negatives that follow fall into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

SCALE = 256
ANCHORS_IN_BLOCK = 4096
VECTORS_IN_BLOCK = 32768
PAIRS_AT_ONCE = 1 << 22
SCORES = "anchor_id long, score long, vec_id long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of rows without a null and with finite components only."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)


def _components(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as whole numbers, ``floor(256 * x)``; shorter ones end in zeros."""
    sizes = np.fromiter((len(v) for v in column), np.int64, len(column))
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(SCALE * values.astype(np.float64))
    return matrix


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids, labels and vectors by rising id; of rows that repeat an id the smallest counts."""
    ids, labels, vectors = table["vec_id"].to_numpy(), table["label"].to_numpy(), _components(table["embedding"])
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return order, ids[order], labels[order], vectors[order]


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, exact as long as they fit 64 bits."""
    width = min(anchors.shape[1], vectors.shape[1])
    anchors, vectors = anchors[:, :width], vectors[:, :width]
    if np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1) < 1 << 52:
        return anchors @ vectors.T
    return anchors.astype(np.int64) @ vectors.T.astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's ``n`` highest allowed scores; of equal scores the first column wins."""
    left = np.where(allowed, scores, -np.inf)
    rows = np.arange(len(left))
    for _ in range(min(n, left.shape[1])):
        columns = left[rows].argmax(axis=1) if len(rows) < len(left) else left.argmax(axis=1)
        found = left[rows, columns] > -np.inf
        rows, columns = rows[found], columns[found]
        if not len(rows):
            return
        yield rows, columns
        left[rows, columns] = -np.inf


def _table(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    columns = zip(*parts, strict=True) if (parts := list(parts)) else ([], [], [])
    arrays = [np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in columns]
    return pa.table(dict(zip(("anchor_id", "score", "vec_id"), arrays, strict=True)))


def _nearest_of_label(anchors: pa.Table, vectors: pa.Table, n: int) -> pa.Table:
    """Each anchor's ``n`` best-scoring other vectors of its label within a block."""
    _, anchor_ids, anchor_labels, a = _block(anchors)
    _, ids, labels, v = _block(vectors)
    parts = []
    for label in np.intersect1d(anchor_labels, labels):
        of_label = np.flatnonzero(labels == label)
        mine = np.flatnonzero(anchor_labels == label)
        for some in np.array_split(mine, -(-len(mine) * len(of_label) // PAIRS_AT_ONCE)):
            scores = _scores(a[some], v[of_label])
            for i, j in _best(scores, anchor_ids[some, None] != ids[of_label], n):
                parts.append((anchor_ids[some[i]], scores[i, j], ids[of_label[j]]))
    return _table(parts)


def _just_under(anchors: pa.Table, vectors: pa.Table, n: int, least: int, most: int) -> pa.Table:
    """Each anchor's ``n`` best-scoring vectors of other labels within a block, for the window of each positive."""
    order, anchor_ids, anchor_labels, a = _block(anchors)
    _, ids, labels, v = _block(vectors)
    windows = [np.array(w, np.int64) for w in anchors["positives"].take(pa.array(order)).to_pylist()]
    parts = []
    for some in np.array_split(np.arange(len(a)), max(1, -(-len(a) * len(v) // PAIRS_AT_ONCE))):
        scores = _scores(a[some], v)
        other = anchor_labels[some, None] != labels
        for turn in range(max((len(windows[i]) for i in some), default=0)):
            having = np.flatnonzero([len(windows[i]) > turn for i in some])
            positive = np.array([windows[some[i]][turn] for i in having])[:, None]
            mine = scores[having]
            allowed = other[having] & (mine >= -(-least * positive // 100)) & (mine <= most * positive // 100)
            for i, j in _best(mine, allowed, n):
                parts.append((anchor_ids[some[having[i]]], mine[i, j], ids[j]))
    return _table(parts)


def in_windows(rows: Iterable[tuple[int, int, bool, int]], n: int, least: int, most: int) -> Iterator[tuple]:
    """``anchor, positive, rank, negative, positive score, negative score`` from sorted scores.

    ``rows`` are ``(anchor, score, negative, id)`` by anchor, falling score,
    positives first, and id. Only the open windows of one anchor are held.
    """
    anchor, windows, last = None, [], None
    for row in rows:
        if row == last:  # several windows of a block can name the same negative
            continue
        last = row
        of, score, negative, vector = row
        if of != anchor:
            anchor, windows = of, []
        if not negative:
            windows.append([vector, score, 0])
            continue
        for window in windows:
            positive, top, found = window
            if found < n and least * top <= 100 * score <= most * top:
                window[2] += 1
                yield anchor, positive, found + 1, vector, top, score


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor's ``positives`` nearest vectors of its label.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` says which rows are
    anchors. Scores are inner products of components rounded down to 1/256. A
    negative has another label and a score from ``least`` to ``most`` percent of the
    positive's. Higher scores come first, then smaller ids. Rows with a null or a
    component that is not finite take no part; rows that repeat an id count once.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    points = usable(vectors).withColumn("is_anchor", F.coalesce(anchors, F.lit(False)))
    total, chosen = points.agg(F.count("*"), F.count_if("is_anchor")).first()
    vector_blocks, anchor_blocks = -(-total // VECTORS_IN_BLOCK) or 1, -(-chosen // ANCHORS_IN_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def copies(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.withColumn(own, block(own_count)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    keys = ["anchor_block", "vector_block"]
    columns = [F.col(c).alias(c) for c in ("vec_id", "label", "embedding")]  # attributes of its own, to meet the same table
    all_vectors = copies(points.select(*columns), "vector_block", vector_blocks, "anchor_block", anchor_blocks).groupBy(*keys)

    def meet(rows: DataFrame, compare) -> DataFrame:
        placed = copies(rows, "anchor_block", anchor_blocks, "vector_block", vector_blocks)
        return placed.groupBy(*keys).cogroup(all_vectors).applyInArrow(compare, SCORES)

    chosen_rows = points.where("is_anchor").drop("is_anchor")
    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(meet(chosen_rows, lambda a, v: _nearest_of_label(a, v, positives))
                  .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= positives).drop("place"), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    under = meet(chosen_rows.join(windows, "vec_id"), lambda a, v: _just_under(a, v, negatives, least, most))

    scores = near.withColumn("negative", F.lit(False)).unionByName(under.withColumn("negative", F.lit(True)))
    falling = scores.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "vec_id")),
                                                        strict=True))
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        found = in_windows(rows, negatives, least, most)
        while some := [row for _, row in zip(range(10_000), found, strict=False)]:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names)

    return falling.mapInArrow(
        stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
