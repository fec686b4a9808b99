"""Find benchmark items inside documents, edited ones too, by q-gram counting and banded alignment.

An item (long ones in overlapping pieces) that occurs with at most ``k`` edits
shares at least ``m - q + 1 - k * q`` of its q-grams with the place where it
occurs, all near one diagonal. One vectorised pass marks the positions of a text
whose q-gram any item has; only stretches with enough marks are looked at again,
their q-grams are counted in overlapping diagonal bands, and bands that reach the
bound are verified by alignment within the band, thousands side by side: items
often share an instruction, and a text that quotes it is near all of them.

Items too short to allow edits are looked up as a whole: their text has to occur
unchanged, from one word boundary to another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.words import chunks, mixed, text_bytes

Q = 8
PIECE = 128
LEAST_BYTES = 32
LEAST_WORDS = 3
BLOCK_BYTES = 16 << 20
SHARED_BYTES = 8
ALIGNED = 4096
COUNTED = 1 << 21
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Characters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_PLAIN = np.full(256, 32, np.uint8)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalnum():
        _PLAIN[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits with single spaces between, and where each byte came from."""
    values = _PLAIN[data]
    keep = values != 32
    keep[1:] |= values[:-1] != 32
    origin = np.flatnonzero(keep)
    return values[origin], origin


def grams(values: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    g = values.astype(np.uint64)
    for width in (1, 2, 4):
        g = g[:-width] | (g[width:] << np.uint64(8 * width)) if len(g) > width else g[:0]
    return g


def _slots(g: np.ndarray) -> np.ndarray:
    return (g * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


class Piece(NamedTuple):
    item: int
    text: np.ndarray
    edits: int
    shared: int


class Index(NamedTuple):
    ids: list
    pieces: list[Piece]
    table: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    at: np.ndarray
    short: list[Piece]
    starts: np.ndarray
    lengths: dict[int, tuple[np.ndarray, np.ndarray]]


def _tells(text: bytes) -> bool:
    """Whether a short item has enough words to be known by; two characters without spaces count as a word."""
    text = text.decode()
    return len(text.encode()) >= Q and len(UNSPACED.findall(text)) // 2 + len(UNSPACED.sub(" ", text).split()) >= LEAST_WORDS


def _whole(g: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, made from the q-grams that cover them."""
    total = np.zeros(len(at), np.uint64)
    for offset in (*range(0, length - Q, Q), length - Q):
        total = mixed(total) + g[at + offset]
    return total


def _by_length(short: list[Piece]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Where the first q-grams of short items stand in a table, and for each length the items' sorted hashes."""
    starts, lengths = np.zeros(1 << _TABLE_BITS if short else 0, bool), {}
    for length in {len(piece.text) for piece in short}:
        numbers = np.array([n for n, piece in enumerate(short) if len(piece.text) == length])
        found = [grams(short[n].text) for n in numbers]
        starts[_slots(np.array([g[0] for g in found]))] = True
        keys = np.concatenate([_whole(g, np.zeros(1, np.int64), length) for g in found])
        order = np.argsort(keys, kind="stable")
        lengths[length] = keys[order], numbers[order]
    return starts, lengths


def build_index(ids: list, texts: list[str]) -> Index:
    """Cut items into pieces of about ``PIECE`` bytes and index their q-grams; ones under ``LEAST_BYTES`` are kept whole."""
    pieces, brief = [], []
    for item, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        values = np.frombuffer(plain(data)[0].tobytes().strip(), np.uint8)
        last = len(values) - PIECE
        short = last <= PIECE // 4
        for start in [0] if short else [*range(0, last, PIECE // 2), last]:
            part = values if short else values[start:start + PIECE]
            if len(part) >= LEAST_BYTES:
                most = len(part) - Q + 1
                edits = min(len(part) // 10, (most - len(part) // 5) // Q)
                pieces.append(Piece(item, part, edits, most - edits * Q))
            elif _tells(part.tobytes()):
                brief.append(Piece(item, part, 0, len(part) - Q + 1))
    found = [grams(piece.text) for piece in pieces]
    every = np.concatenate([np.zeros(0, np.uint64), *found])
    order = np.argsort(every, kind="stable")
    values, first = np.unique(every[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_slots(values)] = True
    owner = np.repeat(np.arange(len(pieces)), [len(g) for g in found])
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in found)])
    return Index(ids, pieces, table, values, np.append(first, len(every)), owner[order], at[order], brief, *_by_length(brief))


def _padded(rows: list[bytes]) -> np.ndarray:
    """Byte strings as columns as long as the longest, padded with zeros."""
    width = max(map(len, rows))
    return np.frombuffer(b"".join(row.ljust(width, b"\0") for row in rows), np.uint8).reshape(len(rows), width).T


def fewest_edits(pairs: dict[int, tuple[bytes, bytes]], most: int) -> dict[int, tuple[int, int]]:
    """For each piece and text, the fewest edits that turn the piece into some part of the text, and where that part ends.

    Pairs that need more than ``most`` edits are given up on the way. All others are aligned side by side, one byte of the pieces at a time. Pairs with
    the same text whose pieces begin alike share one column until the pieces differ.
    """
    texts = {text: column for column, text in enumerate(dict.fromkeys(text for _, text in pairs.values()))}
    columns, letters = {n: texts[text] for n, (_, text) in pairs.items()}, _padded(list(texts))
    sizes = np.array([len(text) for text in texts])
    steps = np.arange(len(letters) + 1, dtype=np.int16)[:, None]
    row = np.zeros((len(steps), len(texts)), np.int16)
    for start in range(0, max(len(piece) for piece, _ in pairs.values()), SHARED_BYTES):
        parts: dict[tuple[int, bytes], int] = {}
        hopeful = (row.min(axis=0) <= most).tolist()
        columns = {n: parts.setdefault((column, pairs[n][0][start:start + SHARED_BYTES]), len(parts))
                   for n, column in columns.items() if hopeful[column]}
        if not columns:
            return {}
        before, lengths = [column for column, _ in parts], np.array([len(part) for _, part in parts])
        row, letters, sizes = row[:, before], letters[:, before], sizes[before]
        for i, byte in enumerate(_padded([part for _, part in parts])):
            best = row + np.int16(1)
            np.minimum(best[1:], row[:-1] + (letters != byte), out=best[1:])
            best[0] = start + i + 1
            best = np.minimum.accumulate(best - steps, axis=0) + steps
            row = best if lengths.min() > i else np.where(lengths > i, best, row)
    row = np.where(steps <= sizes, row, np.iinfo(np.int16).max)
    ends = row.argmin(axis=0)
    found = {n: (int(row[ends[column], column]), int(ends[column])) for n, column in columns.items()}
    return {n: (edits, end) for n, (edits, end) in found.items() if edits <= most}


def _crowded(marks: np.ndarray, width: int, least: int) -> np.ndarray:
    """Marked positions in some stretch of ``width`` that has at least ``least`` marks."""
    at = np.flatnonzero(marks)
    if len(at) < least:
        return at[:0]
    full = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] < width)
    cover = np.zeros(len(at) + 1, np.int32)
    np.add.at(cover, full, 1)
    np.add.at(cover, full + least, -1)
    return at[np.cumsum(cover[:-1]) > 0]


def _apart(before: str, after: str) -> bool:
    """Whether a word can end between two characters."""
    return not all(c.isalnum() and not UNSPACED.match(c) for c in (before, after))


def _short_leaks(index: Index, data: np.ndarray, bounds: np.ndarray, values: np.ndarray, origin: np.ndarray,
                 inner: np.ndarray, g: np.ndarray) -> Iterator[tuple[int, Piece, int]]:
    """``text, piece, start`` for the first place of each short item in each text."""
    at, done = np.flatnonzero(index.starts[_slots(g)]), set()
    for length, (keys, numbers) in index.lengths.items():
        near = at[at + length <= len(values)]
        found = _whole(g, near, length)
        low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
        for i in np.flatnonzero(high > low).tolist():
            start, end = int(near[i]), int(near[i]) + length
            text = int(np.searchsorted(inner, start, side="right")) - 1
            if end > inner[text + 1]:
                continue
            first, last = origin[start], origin[end - 1] + 1
            before = data[max(first - 4, bounds[text]):first].tobytes().decode(errors="ignore")[-1:]
            after = data[last:min(last + 4, bounds[text + 1])].tobytes().decode(errors="ignore")[:1]
            quoted = values[start:end].tobytes()
            inside = quoted.decode(errors="ignore")
            if not (_apart(before or " ", inside[:1]) and _apart(inside[-1:], after or " ")):
                continue
            for number in numbers[low[i]:high[i]].tolist():
                if (text, number) not in done and index.short[number].text.tobytes() == quoted:
                    done.add((text, number))
                    yield text, index.short[number], start


def _likely_places(index: Index, values: np.ndarray, inner: np.ndarray, g: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``text, piece, start, end`` of each diagonal band with as many q-grams of a piece as it must share."""
    width = max(len(piece.text) + piece.edits for piece in index.pieces)
    band = max(piece.edits for piece in index.pieces) + 1
    bands = len(values) // band + 2 * PIECE
    least = np.array([piece.shared for piece in index.pieces])
    at = _crowded(index.table[_slots(g)], width, least.min())
    where = np.minimum(np.searchsorted(index.grams, g[at]), len(index.grams) - 1)
    at, where = at[index.grams[where] == g[at]], where[index.grams[where] == g[at]]
    if not len(at):
        return
    # Many items can share a q-gram. Places too far apart for one band are counted one after the other.
    times, text = index.first[where + 1] - index.first[where], np.searchsorted(inner, at, side="right") - 1
    stretch = np.cumsum(np.diff(at, prepend=at[0]) > width + 2 * band)
    stretch += text
    load = np.cumsum(np.bincount(stretch, times)) // COUNTED
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(load[stretch])) + 1):
        first, n = index.first[where[some]], times[some]
        posting = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        piece = index.piece[posting]
        keys = ((np.repeat(text[some], n) * len(least) + piece) * bands
                + (np.repeat(at[some], n) - index.at[posting]) // band + PIECE)
        keys, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        owners, lows = np.divmod(keys, bands)
        enough = counts >= least[owners % len(least)]
        for owner, low in zip(owners[enough].tolist(), (lows[enough] - PIECE).tolist(), strict=True):
            one = index.pieces[owner % len(least)]
            yield (owner // len(least), owner % len(least), max(low * band - one.edits, int(inner[owner // len(least)])),
                   min((low + 2) * band + len(one.text) + one.edits, int(inner[owner // len(least) + 1])))


def leaks(index: Index, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """``text, item, start, end, edits`` for each piece found in each text, in characters of the text."""
    data, bounds = text_bytes(column)
    if not (index.pieces or index.short) or not len(data):
        return
    values, origin = plain(data)
    inner = np.searchsorted(origin, bounds)
    g = grams(values)

    def characters(text: int, start: int, end: int) -> tuple[int, int]:
        first = (data[bounds[text]:origin[end - 1] + 1] & 0xC0) != 0x80
        return int(first[:origin[start] - bounds[text]].sum()), int(first.sum())

    if index.short:
        for text, piece, start in _short_leaks(index, data, bounds, values, origin, inner, g):
            yield text, piece.item, *characters(text, start, start + len(piece.text)), 0
    if not index.pieces:
        return
    done, most = set(), max(piece.edits for piece in index.pieces)
    places = _likely_places(index, values, inner, g)
    while some := list(islice(places, ALIGNED)):
        parts = [values[start:end].tobytes() for _, _, start, end in some]
        pieces = [index.pieces[number].text.tobytes() for _, number, _, _ in some]
        exact = [part.find(piece) for part, piece in zip(parts, pieces, strict=True)]
        found = {n: (0, at, at + len(pieces[n])) for n, at in enumerate(exact) if at >= 0}
        edited = {n: (pieces[n], parts[n]) for n, at in enumerate(exact) if at < 0}
        near = {n: end for n, end in fewest_edits(edited, most).items() if end[0] <= index.pieces[some[n][1]].edits} if edited else {}
        if near:
            back = fewest_edits({n: (pieces[n][::-1], parts[n][:end][::-1]) for n, (_, end) in near.items()}, most)
            found |= {n: (edits, end - back[n][1], end) for n, (edits, end) in near.items()}
        for n, (edits, first, end) in sorted(found.items()):
            text, number, start, _ = some[n]
            if (text, number) not in done:
                done.add((text, number))
                yield text, index.pieces[number].item, *characters(text, start + first, start + end), edits


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, each small enough for every task to hold."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield build_index([row.item_id for row in rows], [row.text for row in rows])


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns and ``leaks``, an array with an entry for each item of ``benchmark`` in ``text``.

    An entry has ``item_id``, ``start`` and ``end`` (characters), ``edits`` and
    ``share``, the part of the item's pieces that was found. Items under
    ``LEAST_BYTES`` match only unchanged and as whole words. Null and blank items
    and those under ``LEAST_WORDS`` words, which tell nothing by themselves,
    match nothing; a null text has no leaks.
    A column called ``leaks`` is replaced.
    """
    kind = benchmark.schema["item_id"].dataType
    entry = T.ArrayType(T.StructType([
        T.StructField("item_id", kind), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("edits", T.IntegerType()), T.StructField("share", T.DoubleType())]))
    arrow_entry = pa.list_(pa.struct([("item_id", to_arrow_type(kind)), ("start", pa.int32()), ("end", pa.int32()),
                                      ("edits", pa.int32()), ("share", pa.float64())]))

    def finder(shared: Broadcast):
        def find(texts: pa.Array) -> pa.Array:
            pieces, found, before = Counter(piece.item for piece in shared.value.pieces + shared.value.short), [{} for _ in range(len(texts))], 0
            for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                for text, item, start, end, edits in leaks(shared.value, part.column("text")):
                    old = found[before + text].get(item, (start, end, 0, 0.0))
                    found[before + text][item] = min(old[0], start), max(old[1], end), old[2] + edits, old[3] + 1 / pieces[item]
                before += part.num_rows
            names = ("start", "end", "edits", "share")
            return pa.array([[{"item_id": shared.value.ids[item], **dict(zip(names, values, strict=True))}
                              for item, values in sorted(row.items())] for row in found], arrow_entry)
        return F.arrow_udf(find, entry)

    share = docs.sparkSession.sparkContext.broadcast
    return docs.withColumn("leaks", F.concat(*(finder(share(index))("text") for index in _indexes(benchmark))))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return with_leaks(rows, benchmark).where(F.size("leaks") == 0).select("_row.*")


def benchmark_leaks(spark, tables: str) -> DataFrame:
    """The benchmark items that each document holds; documents without any give no row."""
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return with_leaks(docs.select("doc_id", "text"), items).select("doc_id", F.inline("leaks"))
