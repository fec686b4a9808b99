"""Key, flag, whitespace, URL, digest and date expressions on hand-written values."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.functions.keys import (digest_prefix_value, is_original, percent_encode, request_url,
                                    seeded_digest, validated_key)
from marquee.functions.text import UNICODE_WHITESPACE, loose_form, strip_unicode

KEYS = [("tt0000001", "tt0000001"), ("NM12345678", "NM12345678"), ("tt0000001\n", "tt0000001"),
        ("TT1234567", "TT1234567"), ("tt١٢٣٤٥٦٧", "tt١٢٣٤٥٦٧"),
        ("tt123456", None), ("tt123456789", None), ("t10000001", None), (" tt0000001", None),
        ("tt0000001 ", None), ("tt0000001\r", None), ("tt0000001\n\n", None), ("ttO000001", None),
        ("\\N", None), ("", None), (None, None)]


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_validated_key(spark):
    assert _eval(spark, [k for k, _ in KEYS], validated_key) == [v for _, v in KEYS]


def test_original_flag(spark):
    flags = ["1", " 1", "01", "+1", "1 ", None, "", "1.0", "true", "x", "\\N", "-1", "0", "yes", "11"]
    expected = [True, True, True, True, True] + [False] * 10
    assert _eval(spark, flags, is_original) == expected


def test_strip_matches_python(spark):
    values = ["\n\tA  b\xa0 \r", "\x1c\x1fx\x85", "   ", "", None, "​zero-width​",
              UNICODE_WHITESPACE + "in side" + UNICODE_WHITESPACE]
    assert _eval(spark, values, strip_unicode) == [None if v is None else v.strip() for v in values]


def test_whitespace_set_is_pythons():
    assert sorted(UNICODE_WHITESPACE) == [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_percent_encoding_and_urls(spark):
    assert _eval(spark, ["tt0000001", "a b", "x*y~z.-_", "é&="], percent_encode) == [
        "tt0000001", "a%20b", "x%2Ay~z.-_", "%C3%A9%26%3D"]
    assert _eval(spark, ["tt1"], lambda c: request_url(c)) == ["http://api.filmfacts.test/?i=tt1"]


def test_digests_match_hashlib(spark):
    keys = ["tt0000001", "TT10000002", "é"]
    digests = _eval(spark, keys, lambda c: seeded_digest(c, "0"))
    assert digests == [hashlib.md5(f"0:{k}".encode()).hexdigest() for k in keys]
    prefixes = _eval(spark, keys, lambda c: digest_prefix_value(seeded_digest(c, "0")))
    assert prefixes == [int(d[:8], 16) for d in digests]


@pytest.mark.parametrize("text,form", [("The  Matrix\t", "the matrix"), ("STRASSE", "strasse"),
                                       ("Straße", "strasse"), ("Café", "café"), (None, None)])
def test_loose_form(text, form):
    assert loose_form(text) == form
