"""Encode texts as byte-level BPE tokens and decode them again.

Most words need no merging. A word's tokens are first guessed by taking the
longest known token at each place. A sequence of tokens is what merging would
give exactly if that holds for each two neighbours alone, so the guesses of a
whole batch are checked pair by pair with numpy. Only words with a pair that
fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.words import chunks

VOCABULARY_FILE = "byte_bpe_50k.json"
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# ``regex`` and the tokenizers library know different versions of Unicode. They agree on all characters but these.
UNSURE = regex.compile(r"[^\0-\u0557\u0900-\u0c5b\u0d00-\u208e\u20a0-\ua7cd\uac00-\ud7a3\uff00-\uffef]")
CACHED_WORDS = 200_000
SHORT_WORD = 64  # bytes
NEVER = np.iinfo(np.int64).max
NO_MERGE = (NEVER, -1)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The tokens and merges of one vocabulary file, given as its text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        characters = byte_characters()
        names = {name: bytes(characters[c] for c in name) for name in parts["model"]["vocab"]}
        self.ids = {names[name]: number for name, number in parts["model"]["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        if any(token[flag] for token in parts["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that take more than their own text are not supported")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer

        count = max([*self.ids.values(), *self.special.values()]) + 1
        self.texts = [b""] * count
        for text, number in chain(self.ids.items(), ((t.encode(), n) for t, n in self.special.items())):
            self.texts[number] = text
        self.made = np.full(count, -1)  # the rank of the merge that makes a token; -1 for single bytes
        self.first, self.second = np.zeros(count, np.int64), np.zeros(count, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            a, b = (names[name] for name in (merge.split(" ") if isinstance(merge, str) else merge))
            token = self.ids[a + b]
            if self.made[token] >= 0:
                raise ValueError(f"token {token} is made by two merges")
            self.made[token], self.first[token], self.second[token] = rank, self.ids[a], self.ids[b]
            self.merges[self.ids[a], self.ids[b]] = rank, token
        keys = self.first * count + self.second
        merged = np.flatnonzero(self.made >= 0)
        self.pair_tokens = merged[np.argsort(keys[merged])]
        self.pair_keys = np.append(keys[self.pair_tokens], NEVER)
        self.pair_ranks = np.append(self.made[self.pair_tokens], NEVER)

        self.reach: dict[bytes, int] = {}  # the longest token that starts with four given bytes
        for text in self.ids:
            if len(text) > 3:
                self.reach[text[:4]] = max(self.reach.get(text[:4], 4), len(text))
        self.single = [self.ids[bytes([byte])] for byte in range(256)]
        self.cache: dict[str, tuple[int, ...]] = {}

    def longest_tokens(self, word: bytes) -> list[int]:
        """The longest known token at each place, from left to right."""
        tokens, at, size, ids, reach = [], 0, len(word), self.ids, self.reach
        while at < size:
            end = min(at + reach.get(word[at:at + 4], 3), size)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            tokens.append(token)
            at = end
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of each two tokens gives just these two.

        Merges are undone from the last to the first. The pieces that touch at
        the border must never have been free to merge with each other before
        one of them merged into its own token. Equal merges go from left to right.
        """
        good = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_until = right_until = np.full(len(left), NEVER)
        while len(rows):
            keys = left * len(self.made) + right
            at = np.searchsorted(self.pair_keys, keys)
            rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            clash = (rank < left_until) & (rank <= right_until) & (rank != NEVER)
            good[rows[clash]] = False
            made_left, made_right = self.made[left], self.made[right]
            undo_left = made_left > made_right
            left_until, right_until = np.where(undo_left, made_left, left_until), np.where(undo_left, right_until, made_right)
            whole = ~clash & ((made_left >= 0) | (made_right >= 0))
            left, right = np.where(undo_left, self.second[left], left), np.where(undo_left, right, self.first[right])
            rows, left, right, left_until, right_until = (
                values[whole] for values in (rows, left, right, left_until, right_until))
        return good

    def merged(self, word: bytes) -> list[int]:
        """The tokens of a word by merging its bytes, lowest rank first and from left to right."""
        if len(word) <= SHORT_WORD:
            return self.merged_short(word)
        parts = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (merge := self.merges.get((parts[i], parts[after[i]]))):
                heapq.heappush(waiting, (merge[0], i, parts[i], parts[after[i]]))

        for i in range(len(word) - 1):
            offer(i)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part >= 0]

    def merged_short(self, word: bytes) -> list[int]:
        """As ``merged``; looks through all pairs for each merge, which is faster for a few bytes."""
        parts = [self.single[byte] for byte in word]
        merges = self.merges
        found = [merges.get(pair, NO_MERGE) for pair in pairwise(parts)]
        while found and (best := min(found)) is not NO_MERGE:
            i = found.index(best)
            parts[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merges.get((parts[i - 1], best[1]), NO_MERGE)
            if i < len(found):
                found[i] = merges.get((best[1], parts[i + 1]), NO_MERGE)
        return parts

    def learn(self, words: Iterable[str]) -> None:
        """Put the tokens of new words into the cache."""
        words = list(words)
        data = [word.encode() for word in words]
        tokens = [self.longest_tokens(word) for word in data]
        flat = np.fromiter(chain.from_iterable(tokens), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(t) for t in tokens])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * len(self.made) + flat[inside + 1], return_inverse=True)
        good = self.compatible(*np.divmod(pairs, len(self.made)))
        for i in np.unique(owner[inside[~good[which]]]).tolist():
            tokens[i] = self.merged(data[i])
        self.cache.update(zip(words, map(tuple, tokens), strict=True))

    def words(self, text: str) -> list[str]:
        if not UNSURE.search(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; special tokens written out in a text count as such."""
        pieces = [self.specials.split(text or "") for text in texts]
        split = [[[piece] if i % 2 else self.words(piece) for i, piece in enumerate(parts)] for parts in pieces]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self.cache.update((text, (number,)) for text, number in self.special.items())
        words = [list(chain.from_iterable(parts)) for parts in split]
        self.learn(set().union(*words).difference(self.cache))
        return [np.fromiter(chain.from_iterable(map(self.cache.__getitem__, w)), np.int32) for w in words]

    def decode(self, tokens: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def vocabulary(spark: SparkSession, path: str | None = None):
    """The text of a vocabulary file (a few MB), sent to every executor; by default one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, definition) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``: its token ids, none for a null or empty text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(definition.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                tokens = pairs.encode(part["text"].to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens)))
                yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded(tokens: Column | str, definition) -> Column:
    """The text of a column of token ids; null gives an empty text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pairs = _loaded(definition.value)
        return pa.array((pairs.decode(tokens.values.to_numpy().tolist()) if tokens.is_valid else "" for tokens in lists), pa.string())

    return decode(tokens)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs(doc_id, text)``.

    Digests tell whether two runs, or two tokenizers, agree without storing
    the tokens. Repeated rows are each encoded; a null text counts as empty.
    """
    definition = vocabulary(docs.sparkSession, path)
    return encoded(docs, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", definition), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"))
