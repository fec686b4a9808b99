"""Operators on small hand-built frames, including null keys and repeats."""
from marquee.operators.sets import except_all_counts, expand_copies, new_rows_anti_join
from marquee.operators.titles import catalogue_candidates, first_per_key, rejected_rows

AKAS = "titleId string, title string, isOriginalTitle string, src_file string, line_no long"


def test_first_row_wins_even_with_null_title(spark):
    rows = [("a", None, "f1", 1), ("a", "y", "f1", 2), (None, "n1", "f2", 1), (None, "n2", "f1", 3)]
    df = spark.createDataFrame(rows, "k string, title string, src_file string, line_no long")
    got = {(r.k, r.title) for r in first_per_key(df, "k", payload=("title",)).collect()}
    assert got == {("a", None), (None, "n2")}


def test_anti_join_keeps_left_nulls_and_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(new_rows_anti_join(left, right, "k").collect(), key=repr) == sorted(
        [(None,), ("b",)], key=repr)


def test_anti_join_with_empty_target_keeps_all(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([], "k string")
    assert new_rows_anti_join(left, right, "k").count() == 2


def test_except_all_keeps_surplus_copies(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",), ("c",), ("c",)], "k string")
    right = spark.createDataFrame([("a",), (None,), ("c",), ("x",)], "k string")
    counts = {tuple(r) for r in except_all_counts(left, right, "k").collect()}
    assert counts == {("a", 1), ("b", 1), ("c", 2)}
    expanded = sorted(r.k for r in expand_copies(except_all_counts(left, right, "k"), "k").collect())
    assert expanded == sorted(r.k for r in left.exceptAll(right).collect())


def test_catalogue_candidates_validate_before_deduplicating(spark):
    rows = [("tt0000001\n", "with LF", "1", "f1", 1),   # valid once the LF is removed: first row
            ("tt0000001", "clean", "1", "f1", 2),
            ("tt0000002", "not original", "0", "f1", 3),
            ("tt0000002", "original", "1", "f1", 4),
            ("tt0000003", "junk flag", "true", "f1", 5),
            ("bad", "bad key", "1", "f1", 6),
            (None, "null key", "1", "f1", 7)]
    akas = spark.createDataFrame(rows, AKAS)
    got = {(r.title_id, r.title) for r in catalogue_candidates(akas).collect()}
    assert got == {("tt0000001", "with LF"), ("tt0000002", "original")}
    reasons = {(r.line_no, r.reason) for r in rejected_rows(akas).collect()}
    assert reasons == {(2, "duplicate"), (3, "not_original"), (5, "not_original"),
                       (6, "invalid_key"), (7, "null_key")}
