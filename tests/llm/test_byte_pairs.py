"""Tokens against the tokenizers library, which reads the same vocabulary file."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from marquee.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def pairs(path):
    with open(path, encoding="utf-8") as file:
        return byte_pairs.BytePairs(file.read())


def test_random_texts_encode_as_the_library_does(pairs, library):
    rng = random.Random(3)
    letters = "aaabbeetthhiinn  '’\n\t<|endoftext|>é漢字🙂؀\x1c\x85‍123.,!"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(5000)]
    texts += ["", "a" * 5000, "<|endoftext|>" * 3, "x" * 100_000, " " * 50_000, "ab" * 20_000, "I'll we've 'S  end  \n"]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in pairs.encode(texts)] == expected
    assert [pairs.decode(ids) for ids in expected] == texts


def test_words_split_alike_for_every_character_taken_as_sure(pairs, library):
    for code in range(0x10000):
        if not 0xD800 <= code < 0xE000 and not byte_pairs.UNSURE.search(chr(code)):
            text = f"a{chr(code)}1{chr(code)}! {chr(code)}"
            assert byte_pairs.WORDS.findall(text) == [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]


def test_cut_bytes_decode_as_in_the_library(pairs, library):
    ids = library.encode("漢字🙂", add_special_tokens=False).ids
    for end in range(len(ids)):
        assert pairs.decode(ids[:end]) == library.decode(ids[:end], skip_special_tokens=False)


def _digests(doc_id, text, library):
    ids = library.encode(text or "", add_special_tokens=False).ids
    back = library.decode(ids, skip_special_tokens=False)
    return (doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(back.encode()).hexdigest())


def test_digests_of_stored_and_odd_documents(spark, data_root, library):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (None, "x <|endoftext|>"), (-3, " \n\t ")], docs.schema)
    rows = docs.union(odd)
    expected = sorted((_digests(r.doc_id, r.text, library) for r in rows.collect()), key=repr)
    assert sorted(map(tuple, byte_pairs.token_digests(rows).collect()), key=repr) == expected


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x", 5)], "doc_id long, text string, ids string, n_tokens int")
    assert byte_pairs.token_digests(docs).first().n_tokens == 1
    assert byte_pairs.token_digests(docs.limit(0)).count() == 0
