"""Reading landed title files and writing stored tables."""

import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.sources import store
from marquee.sources.tsv import read_title_files

HEADER = ["titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"]


def _write(folder, name, header, rows, compress=True):
    os.makedirs(folder, exist_ok=True)
    opener = gzip.open if compress else open
    with opener(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
        f.write("\t".join(header) + "\n")
        for row in rows:
            f.write("\t".join(row[c] for c in header) + "\n")


def _row(tid, title, flag="1"):
    return {"titleId": tid, "ordering": "1", "title": title, "region": "\\N", "language": "",
            "types": "original", "attributes": "\\N", "isOriginalTitle": flag}


def test_title_files_round_trip_with_odd_fields(spark, tmp_dir):
    # Titles below are made up for the test, including deliberately awkward text.
    rows = [_row("tt0000001", "NA"), _row("tt0000002", '"Open quote'), _row("tt0000003", "None"),
            _row("\\N", "null key"), _row("tt0000005", "  padded  "), _row("tt0000006", "")]
    _write(tmp_dir, "alt_titles.20240101.000.tsv.gz", HEADER, rows)
    _write(tmp_dir, "alt_titles.20240102.000.tsv.gz", HEADER, [_row("tt0000007", "second file")])
    got = read_title_files(spark, tmp_dir).orderBy("src_file", "line_no").collect()
    assert [(r.titleId, r.title, r.region, r.language, r.line_no) for r in got] == [
        ("tt0000001", "NA", None, None, 1), ("tt0000002", '"Open quote', None, None, 2),
        ("tt0000003", "None", None, None, 3), (None, "null key", None, None, 4),
        ("tt0000005", "  padded  ", None, None, 5), ("tt0000006", None, None, None, 6),
        ("tt0000007", "second file", None, None, 1)]
    assert {r.src_file for r in got} == {"alt_titles.20240101.000.tsv.gz", "alt_titles.20240102.000.tsv.gz"}


def test_permuted_header_binds_by_name(spark, tmp_dir):
    rows = [_row(f"tt000000{i}", f"title {i}") for i in range(5)]
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    _write(a, "f.tsv.gz", HEADER, rows)
    _write(b, "f.tsv.gz", list(reversed(HEADER)), rows)
    key = ["titleId", "title", "isOriginalTitle", "line_no"]
    assert read_title_files(spark, a).select(*key).collect() == read_title_files(spark, b).select(*key).collect()


def test_files_of_one_folder_may_order_columns_differently(spark, tmp_dir):
    rows = [_row(f"tt000000{i}", f"title {i}") for i in range(5)]
    _write(tmp_dir, "a.tsv.gz", HEADER, rows)
    _write(tmp_dir, "b.tsv.gz", ["extra", *reversed(HEADER)], [r | {"extra": "x"} for r in rows])
    got = read_title_files(spark, tmp_dir)
    assert got.columns == [*HEADER, "src_file", "line_no"]
    first, second = (got.where(F.col("src_file") == f).drop("src_file").orderBy("line_no").collect() for f in ("a.tsv.gz", "b.tsv.gz"))
    assert first == second and len(first) == 5


def test_damaged_files_are_errors(spark, tmp_dir):
    _write(f"{tmp_dir}/a", "a.tsv.gz", HEADER[1:], [_row("tt0000001", "no key column")])
    with pytest.raises(ValueError, match="a.tsv.gz"):
        read_title_files(spark, f"{tmp_dir}/a")
    _write(f"{tmp_dir}/b", "b.tsv.gz", HEADER, [_row("tt0000001", "one\ttoo many")])
    with pytest.raises(Exception, match="wrong number of fields in b.tsv.gz, line 1"):
        read_title_files(spark, f"{tmp_dir}/b").collect()


def test_line_numbers_survive_split_plain_files(spark, tmp_dir):
    rows = [_row(f"tt{i:07d}", f"title number {i} " + "x" * 40) for i in range(3000)]
    _write(tmp_dir, "big.tsv", HEADER, rows, compress=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        df = read_title_files(spark, tmp_dir)
        assert df.rdd.getNumPartitions() > 4
        got = {(r.titleId, r.line_no) for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(f"tt{i:07d}", i + 1) for i in range(3000)}


def _table(spark, tmp_dir, df):
    name = f"t_{uuid.uuid4().hex[:8]}"
    store.create_table(spark, name, df, os.path.join(tmp_dir, name))
    return name


def test_append_binds_by_name_ignoring_case_and_skips_empty(spark, tmp_dir):
    target = spark.createDataFrame([("tt1", "a", None)], "title_id string, title string, loaded_at timestamp")
    name = _table(spark, tmp_dir, target)
    before = set(os.listdir(os.path.join(tmp_dir, name)))
    assert not store.append_if_nonempty(spark, spark.createDataFrame([], "TITLE string, TITLE_ID string"), name)
    assert set(os.listdir(os.path.join(tmp_dir, name))) == before
    assert store.append_if_nonempty(spark, spark.createDataFrame([("b", "tt2")], "TITLE string, TITLE_ID string"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("tt1", "a", None), ("tt2", "b", None)]


def test_strict_append_rejects_unknown_columns_before_writing(spark, tmp_dir):
    name = _table(spark, tmp_dir, spark.createDataFrame([("x", "y")], "TITLE string, YEAR string"))
    with pytest.raises(ValueError, match="TRAILER"):
        store.append_strict(spark, spark.createDataFrame([("a", "t")], "TITLE string, TRAILER string"), name)
    store.append_strict(spark, spark.createDataFrame([("b",)], "TITLE string"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("b", None), ("x", "y")]


def test_replace_swaps_in_one_step(spark, tmp_dir):
    name = _table(spark, tmp_dir, spark.range(3).withColumnRenamed("id", "x"))
    current = spark.table(name)
    store.replace_table(spark, current.where(F.col("x") > 0).withColumn("x", F.col("x") * 10), name, tmp_dir)
    assert sorted(r.x for r in spark.table(name).collect()) == [10, 20]


def test_query_scan_names_the_single_column_and_rejects_others(spark):
    from marquee.sources.tables import query_scan
    views = {"movie_details": spark.createDataFrame([("tt1",), ("tt1",), ("TT2",)], "IMDBID string")}
    got = query_scan(spark, "select IMDBID as anything from movie_details", views, "titleId")
    assert got.columns == ["titleId"] and sorted(r.titleId for r in got.collect()) == ["TT2", "tt1", "tt1"]
    with pytest.raises(ValueError):
        query_scan(spark, "select IMDBID, IMDBID as b from movie_details", views, "titleId")


def test_append_rejects_unknown_and_case_colliding_columns(spark, tmp_dir):
    name = _table(spark, tmp_dir, spark.createDataFrame([("tt1", "a")], "title_id string, title string"))
    with pytest.raises(ValueError, match="extra"):
        store.append_if_nonempty(spark, spark.createDataFrame([("tt2", "x")], "title_id string, extra string"), name)
    with pytest.raises(ValueError, match="collide"):
        store.append_if_nonempty(spark, spark.createDataFrame([("tt2", "x")], "TITLE string, title string"), name)
    assert spark.table(name).count() == 1


def test_replace_creates_a_missing_table(spark, tmp_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    store.replace_table(spark, spark.range(2), name, tmp_dir)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1]


def test_a_bucketed_table_is_joined_where_it_lies(spark, tmp_dir):
    """Also after an append and a replacement."""
    from marquee.operators.sets import new_rows_anti_join
    stored = spark.range(1000).selectExpr("concat('tt', id) AS title_id", "'t' AS title")
    name = f"b_{uuid.uuid4().hex[:8]}"
    store.create_table(spark, name, stored, f"{tmp_dir}/{name}", key="title_id", buckets=4)
    landed = spark.range(900, 1100).selectExpr("concat('tt', id) AS title_id")

    def new_keys():
        joined = new_rows_anti_join(store.like_buckets(landed, name, "title_id"), spark.table(name), "title_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        scan = plan[:plan.index("Bucketed: true")].splitlines()
        side = next(i for i in reversed(range(len(scan))) if "+- " in scan[i] and "Sort" in scan[i])
        assert not any("Exchange" in line for line in scan[side:])
        return joined.count()

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert new_keys() == 100
        store.append_if_nonempty(spark, landed.withColumn("title", F.lit("new")).where("title_id >= 'tt1000'"), name)
        appended = spark.table(name).count()
        assert new_keys() == 1100 - spark.table(name).select("title_id").distinct().count()
        store.replace_table(spark, spark.table(name), name, tmp_dir)
        assert spark.table(name).count() == appended and store.bucketing(spark, name) == ("title_id", 4)
        assert new_keys() == 1100 - spark.table(name).select("title_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
