"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards, labels every position,
and a document's language is the mean of its positions' probabilities. It is
trained here, in numpy, by backpropagation through time on a bounded sample of
labelled documents. Words repeat a lot, so each task labels every distinct word
of a batch once and weighs it by its count; every word of every text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import chunks, text_bytes, word_bounds, word_hashes

SAMPLE_DOCUMENTS = 2_000
SAMPLE_SPANS = 200_000
WORD_WEIGHT = 1_000_000_000
SPAN = 16
HIDDEN = 8
STEPS = 400
SEEN_SPANS = 1_000_000
BATCH = 400
UNKNOWN = "und"


class Network(NamedTuple):
    """``inputs`` (2, 257, 3h), ``states`` (2, h, 3h), ``out`` (2h, languages), ``bias``; byte 256 is padding."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(inputs: np.ndarray, states: np.ndarray, spans: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction's hidden states after each byte, and what the way back needs. Padding leaves a state as it is."""
    h = states.shape[0]
    state, after, tape = np.zeros((len(spans), h), np.float32), [], []
    for t in range(spans.shape[1]):
        x = inputs[spans[:, t]]
        gates = _sigmoid(x[:, :2 * h] + state @ states[:, :2 * h])
        reset, keep = gates[:, :h], np.where(real[:, t, None], gates[:, h:], np.float32(1))
        recalled = reset * state
        new = np.tanh(x[:, 2 * h:] + recalled @ states[:, 2 * h:])
        tape.append((state, reset, keep, recalled, new))
        state = keep * state + (1 - keep) * new
        after.append(state)
    return np.stack(after, axis=1), tape


def _both(network: Network, spans: np.ndarray) -> tuple[np.ndarray, tuple]:
    real = spans < 256
    ahead, tape = _read(network.inputs[0], network.states[0], spans, real)
    back, tape_back = _read(network.inputs[1], network.states[1], spans[:, ::-1], real[:, ::-1])
    return np.concatenate([ahead, back[:, ::-1]], axis=2), (tape, tape_back)


def position_probabilities(network: Network, spans: np.ndarray) -> np.ndarray:
    """The languages' probabilities at every position of padded byte spans."""
    scores = _both(network, spans)[0] @ network.out + network.bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def _unread(states: np.ndarray, spans: np.ndarray, tape: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry one direction's errors back through time; the gradients of its inputs and states."""
    h, slopes, d_states = states.shape[0], [], np.zeros_like(states)
    carried = np.zeros((len(spans), h), np.float32)
    for t in range(spans.shape[1] - 1, -1, -1):
        state, reset, keep, recalled, new = tape[t]
        carried = carried + errors[:, t]
        d_new = carried * (1 - keep) * (1 - new * new)
        d_recalled = d_new @ states[:, 2 * h:].T
        d_keep = carried * (state - new) * keep * (1 - keep)
        d_reset = d_recalled * state * reset * (1 - reset)
        d_gates = np.concatenate([d_reset, d_keep], axis=1)
        d_states[:, :2 * h] += state.T @ d_gates
        d_states[:, 2 * h:] += recalled.T @ d_new
        slopes.append(np.concatenate([d_gates, d_new], axis=1))
        carried = carried * keep + d_recalled * reset + d_gates @ states[:, :2 * h].T
    read = spans[:, ::-1].T.ravel()
    order = np.argsort(read, kind="stable")
    values, first = np.unique(read[order], return_index=True)
    d_inputs = np.zeros((257, 3 * h), np.float32)
    d_inputs[values] = np.add.reduceat(np.concatenate(slopes)[order], first, axis=0)
    return d_inputs, d_states


def gradients(network: Network, spans: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all real positions."""
    real = spans < 256
    hidden, (tape, tape_back) = _both(network, spans)
    scores = hidden @ network.out + network.bias
    errors = np.exp(scores - scores.max(axis=2, keepdims=True))
    errors /= errors.sum(axis=2, keepdims=True)
    errors[np.arange(len(labels)), :, labels] -= 1
    errors *= real[:, :, None] / np.float32(real.sum())
    d_out = np.einsum("nth,ntl->hl", hidden, errors)
    d_hidden, h = errors @ network.out.T, network.states.shape[1]
    ahead = _unread(network.states[0], spans, tape, d_hidden[:, :, :h])
    back = _unread(network.states[1], spans[:, ::-1], tape_back, d_hidden[:, ::-1, h:])
    return [np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]), d_out, errors.sum(axis=(0, 1))]


def spans_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans as rows of bytes as wide as the longest, padded with 256."""
    at = starts[:, None] + np.arange((ends - starts).max())
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 256).astype(np.int64)


def cut(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into spans of at most ``SPAN`` bytes; also the word that each span comes from."""
    parts = -(-(ends - starts) // SPAN)
    word = np.repeat(np.arange(len(starts)), parts)
    first = starts[word] + SPAN * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return first, np.minimum(first + SPAN, ends[word]), word


def train(spans: list[bytes], labels: list[str], weights: list[int], seed: int = 7) -> Network:
    """Fit the network on spans with their languages, drawn by weight; every language weighs the same."""
    languages, draw = sorted(set(labels)), np.random.default_rng(seed)
    data, bounds = np.frombuffer(b"".join(spans), np.uint8), np.cumsum([0, *map(len, spans)])
    first, last = bounds[:-1], bounds[1:]
    label = np.array([languages.index(x) for x in labels], np.int64)
    of = [np.flatnonzero(label == k) for k in range(len(languages))]
    chances = [np.array(weights, float)[rows] / np.array(weights, float)[rows].sum() for rows in of]
    present = [k for k, rows in enumerate(of) if len(rows)]
    shape = (2, 257, 3 * HIDDEN), (2, HIDDEN, 3 * HIDDEN), (2 * HIDDEN, len(languages)), (len(languages),)
    parameters = [draw.normal(0, scale, s).astype(np.float32) for scale, s in zip((0.3, 0.25, 0.2, 0.0), shape, strict=True)]
    mean, square = [np.zeros_like(w) for w in parameters], [np.zeros_like(w) for w in parameters]
    for step in range(1, STEPS + 1 if len(present) > 1 else 1):
        rows = np.concatenate([draw.choice(of[k], BATCH // len(present) + 1, p=chances[k]) for k in present])
        slopes = gradients(Network(languages, *parameters), spans_of(data, first[rows], last[rows]), label[rows])
        rate = 0.02 * (1 - 0.9 * step / STEPS)
        for w, m, s, g in zip(parameters, mean, square, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return Network(languages, *parameters)


class Seen:
    """Position totals of the spans a task has labelled so far, by hash; starts anew when it holds too many."""

    def __init__(self, languages: int):
        self.hashes, self.sums = np.zeros(0, np.uint64), np.zeros((0, languages), np.float32)

    def add(self, hashes: np.ndarray, sums: np.ndarray) -> None:
        if len(self.hashes) > SEEN_SPANS:
            self.__init__(sums.shape[1])
        order = np.argsort(hashes := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.sums = hashes[order], np.concatenate([self.sums, sums.astype(np.float32)])[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)


def document_probabilities(network: Network, column: pa.Array, seen: Seen | None = None) -> np.ndarray:
    """Each text's mean over all positions of its words; all 0 for a text without words."""
    seen = seen or Seen(len(network.languages))
    data, bounds = text_bytes(column)
    starts, ends, ranges = word_bounds(data, bounds)
    total = np.zeros((len(column), len(network.languages)))
    if not len(starts):
        return total
    first, last, word = cut(starts, ends)
    hashes, one, which = np.unique(word_hashes(data, first, last, lower=False), return_index=True, return_inverse=True)
    at, there = seen.find(hashes)
    sums = np.empty((len(one), len(network.languages)), np.float32)
    sums[there] = seen.sums[at[there]]
    new = np.flatnonzero(~there)
    new = new[np.argsort((last - first)[one[new]], kind="stable")]
    for at in range(0, len(new), 2048):
        some = new[at:at + 2048]
        spans = spans_of(data, first[one[some]], last[one[some]])
        sums[some] = (position_probabilities(network, spans) * (spans < 256)[:, :, None]).sum(axis=1)
    seen.add(hashes[new], sums[new])
    text = np.searchsorted(ranges, word, side="right") - 1
    for k in range(len(network.languages)):
        total[:, k] = np.bincount(text, sums[which, k], minlength=len(column))
    return total / np.maximum(np.bincount(text, last - first, minlength=len(column)), 1)[:, None]


def held_out() -> Column:
    """Documents never learned from: those whose id, as text, has a CRC-32 of 1 modulo 3."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def _turn(rows: str, *parts: str) -> Column:
    """A row's hashed place among the ``rows`` of its language."""
    return (F.xxhash64(*parts) / F.lit(2.0 ** 64) + 0.5) * F.col(rows)


def learn_languages(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, spans: int = SAMPLE_SPANS) -> Network:
    """Train on the whole texts of about ``documents`` labelled rows, equally many of each language.

    Rows are taken by their hashed place among those of their language, so a
    language with few rows is there with all of them, however many others have.
    The executors cut their words into spans and count these; a document's words
    weigh as much as another's, however long it is. Only distinct spans, at most
    ``spans`` of them, reach the driver.
    """
    labelled = docs.where(~held_out()).where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_rows"))
    turns = labelled.join(F.broadcast(sizes), "lang").withColumn("turn", _turn("_rows", "doc_id", "text")).where(F.col("turn") <= documents)
    last = turns.select("turn").orderBy("turn").limit(documents).agg(F.max("turn")).first()[0] or 0.0
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    parts = (turns.where(F.col("turn") <= last).select("lang", words.alias("words"))
             .select("lang", F.explode("words").alias("word"), (F.lit(WORD_WEIGHT) / F.size("words")).cast("long").alias("weight"))
             .select("lang", F.encode("word", "UTF-8").alias("word"), F.greatest("weight", F.lit(1)).alias("weight"))
             .select("lang", "word", "weight", F.explode(F.sequence(F.lit(1), F.octet_length("word"), F.lit(SPAN))).alias("at")))
    counted = stored(parts.select("lang", F.substring("word", F.col("at"), F.lit(SPAN)).alias("span"), "weight")
                     .groupBy("lang", "span").agg(F.sum("weight").alias("weight")), "spans")
    distinct = counted.groupBy("lang").agg(F.count("*").alias("_spans"))
    chosen = (counted.join(F.broadcast(distinct), "lang").withColumn("turn", _turn("_spans", "span")).where(F.col("turn") <= spans)
              .orderBy("turn", "lang", "span").limit(spans).collect())
    return train([bytes(row.span) for row in chosen], [row.lang for row in chosen], [row.weight for row in chosen])


def label_languages(docs: DataFrame, network: Network | None = None) -> DataFrame:
    """``docs`` with all its columns and ``lang_pred, score``, which replace columns of these names.

    ``network`` is trained on ``docs`` itself if none is given. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if there
    is nothing to learn from.
    """
    network = network or learn_languages(docs)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, seen = pa.array(shared.value.languages, pa.string()), Seen(len(shared.value.languages))
        for texts in batches:
            parts = chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            found = np.concatenate([np.zeros((0, len(names))), *(
                document_probabilities(shared.value, part.column("text"), seen) for part in parts)])
            yield pa.StructArray.from_arrays([names.take(pa.array(found.argmax(axis=1))), pa.array(found.max(axis=1))], ["lang", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if network.languages else F.lit(False)
    guess = F.arrow_udf(label, "lang string, score double")("text") if network.languages else F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    rows = docs.select(*(c for c in docs.columns if c.lower() not in ("lang_pred", "score")), guess.alias("_guess"))
    return rows.withColumns({"lang_pred": F.when(known, F.col("_guess.lang")).otherwise(UNKNOWN),
                             "score": F.when(known, F.least(F.lit(1.0), "_guess.score")).otherwise(0.0)}).drop("_guess")


def with_known_language(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` in a language the network knows; others, and texts without letters, go.

    Without any labelled row to learn from, only texts without letters go.
    """
    network = learn_languages(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = label_languages(docs.select(F.struct("*").alias("_row"), "text"), network)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("_row.*")


def document_languages(spark, tables: str) -> DataFrame:
    """The predicted language of all documents, with those marked that nothing was learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return label_languages(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
