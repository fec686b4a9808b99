"""Passages that several documents share, found with a sparse suffix array over words.

1. Only the suffixes that start at content-selected positions are kept: the
   smallest word-group hash in every stretch of ``STRETCH`` positions. Equal
   passages select equal positions. The kept suffixes are sorted by a hash of
   their next words, and equal neighbours from different documents mark places
   where text repeats. The document is part of the sort key, so a suffix that
   very many documents share spreads over several sorted partitions.
2. Around these places matches are extended left and right: the full-length
   windows that contain such a suffix are compared, and those that another
   document holds too are joined into spans. The spans are exact: a word
   belongs to one if and only if a window of ``length`` words around it occurs
   in another document.

The windows are compared by grouped minima and maxima, which combine before they
shuffle, so a passage that a third of all documents share is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import discard, stored
from marquee.llm.words import chunks, long_runs, runs, text_bytes, word_bounds, word_hashes

LENGTH = 50
STRETCH = 25
GROUP = 3


def selected_positions(hashes: np.ndarray, length: int) -> np.ndarray:
    """Positions that hold the smallest hash of some stretch and have a full suffix after them."""
    stretch = min(STRETCH, length - GROUP)
    values = runs(hashes, GROUP)
    if len(hashes) < length:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(values, stretch).argmin(axis=1)
    positions = np.unique(least + np.arange(len(least)))
    return positions[positions + length - stretch + 1 <= len(hashes)]


def _suffixes(length: int):
    """``suffix, doc, at``: the hashed start of each kept suffix."""
    known = length - min(STRETCH, length - GROUP) + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                starts, ends, ranges = word_bounds(data, bounds)
                hashes, docs = word_hashes(data, starts, ends), part.column("doc").to_numpy()
                found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
                for doc, a, b in zip(docs, ranges[:-1], ranges[1:], strict=True):
                    if b - a >= length:
                        at = selected_positions(hashes[a:b], length)
                        found.append((long_runs(hashes[a:b], known)[at], np.full(len(at), doc), at.astype(np.int32)))
                suffix, doc, at = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(suffix.view(np.int64)), pa.array(doc), pa.array(at)], ["suffix", "doc", "at"])
    return suffixes


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that stand beside an equal one of another document.

    Those at a batch's ends may have such a neighbour in the next one, so they stay for the exact comparison.
    """
    for batch in batches:
        if batch.num_rows:
            suffix, doc = batch.column("suffix").to_numpy(), batch.column("doc").to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(suffix[1:] != suffix[:-1]) + 1, [len(suffix)]])
            shared = doc[bounds[:-1]] != doc[bounds[1:] - 1]
            shared[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(shared, np.diff(bounds)))).select(["doc", "at"])


def _windows(length: int):
    """``window, doc, word, start, size``: the windows that contain a repeated suffix's known part."""
    stretch = min(STRETCH, length - GROUP)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                starts, ends, ranges = word_bounds(data, bounds)
                hashes, docs = word_hashes(data, starts, ends), part.column("doc").to_numpy()
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                places = part.column("places").to_pylist()
                for doc, text, a, b, at in zip(docs, bounds, ranges[:-1], ranges[1:], places, strict=False):
                    near = np.zeros(b - a + 1, np.int32)
                    at = np.asarray(at)
                    np.add.at(near, np.maximum(at - stretch + 1, 0), 1)
                    np.add.at(near, at + 1, -1)
                    word = np.flatnonzero(np.cumsum(near[:b - a - length + 1]) > 0)
                    first = characters[starts[a + word]] - characters[text]
                    last = characters[ends[a + word + length - 1]] - characters[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(long_runs(hashes[a:b], length)[word].view(np.int64)), pa.array(np.full(len(word), doc)),
                         *(pa.array(column.astype(np.int32)) for column in (word, first, last - first))],
                        ["window", "doc", "word", "start", "size"])
    return windows


def _shared(windows: DataFrame) -> DataFrame:
    """The windows that more than one document holds."""
    shared = windows.groupBy("window").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b").select("window")
    return windows.join(shared, "window", "left_semi")


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every span of at least ``length`` words of ``docs(doc_id, text)`` that other documents hold too.

    Returns ``doc_id, first_word, n_words, start, end`` (characters from 0, end
    excluded), overlapping and touching repeats joined into one span. Words are
    runs of non-white characters, compared with A-Z lower-cased. All occurrences
    are listed, the first one too. Repeats within one document don't count, and
    neither do repeated rows (equal ``doc_id`` and text). Shorter, blank and null
    texts give no rows.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    suffixes = stored(texts.select("doc", "text").mapInArrow(_suffixes(length), "suffix long, doc long, at int"), "suffixes")
    ordered = suffixes.repartitionByRange("suffix", "doc").sortWithinPartitions("suffix", "doc")
    places = stored(ordered.mapInArrow(_repeated, "doc long, at int").groupBy("doc").agg(F.collect_set("at").alias("places")), "places")
    discard(suffixes)
    windows = stored(texts.select("doc", "text").join(places, "doc").mapInArrow(
        _windows(length), "window long, doc long, word int, start int, size int"), "windows")
    order = Window.partitionBy("doc").orderBy("word")
    apart = F.coalesce((F.col("word") > F.lag("word").over(order) + length).cast("int"), F.lit(1))
    spans = (_shared(windows).withColumn("span", F.sum(apart).over(order)).groupBy("doc", "span").agg(
        F.min("word").alias("first_word"), (F.max("word") - F.min("word") + length).alias("n_words"),
        F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end")))
    return texts.select("doc", "doc_id").distinct().join(spans, "doc").drop("doc", "span")


def document_repeats(spark, tables: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
