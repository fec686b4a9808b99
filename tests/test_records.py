"""Response decoding and detail landing, checked against plain Python on the
stored responses and on hand-written bodies."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from helpers import norm, rows_of
from marquee.functions.records import DETAIL_COLUMNS
from marquee.operators import records as RO
from marquee.plans import enrichment, ratings
from marquee.sources.tables import read_table


def _folders(root):
    yield os.path.join(root, "sf0.01")
    if os.path.isdir(os.path.join(root, "odd")):
        yield os.path.join(root, "odd")


def _responses(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "api_responses").collect()]


def test_json_decode_matches_python(spark, data_root):
    for folder in _folders(data_root):
        got = {r["request_id"]: (r["malformed"], r["fields"]) for r in enrichment.json_decode(spark, folder).collect()}
        for r in _responses(spark, folder):
            fields = brute.decode(r["body"])
            malformed, decoded = got[r["request_id"]]
            assert malformed == (fields is None), r["body"]
            assert (decoded and dict(decoded)) == (fields if fields is None else fields) or (
                decoded == {} and fields == {}), r["body"]


def test_records_to_table_matches_python(spark, data_root):
    for folder in _folders(data_root):
        got = {r["request_id"]: r for r in enrichment.records_to_table(spark, folder).collect()}
        expected_ids = set()
        for r in _responses(spark, folder):
            fields = brute.decode(r["body"])
            if fields is None:
                continue
            expected_ids.add(r["request_id"])
            row = got[r["request_id"]]
            assert {c: row[c] for c in DETAIL_COLUMNS} == brute.detail_row(fields)
            extra = sorted({k.upper() for k in fields} - set(DETAIL_COLUMNS))
            assert list(row["extra_keys"]) == extra
        assert set(got) == expected_ids


def test_response_outcomes_match_python(spark, data_root):
    for folder in _folders(data_root):
        got = {r["request_id"]: r["outcome"] for r in enrichment.response_outcomes(spark, folder).collect()}
        for r in _responses(spark, folder):
            assert got[r["request_id"]] == brute.outcome(r["status_code"], brute.decode(r["body"]))


def test_details_to_land_matches_python(spark, data_root):
    for folder in _folders(data_root):
        landed = {r["IMDBID"] for r in read_table(spark, folder, "movie_details").collect()}
        expected = brute.details_to_land(_responses(spark, folder), landed)
        got = enrichment.details_to_land(spark, folder)
        assert got.columns == DETAIL_COLUMNS
        assert rows_of(got) == sorted((tuple(norm(e[c]) for c in DETAIL_COLUMNS) for e in expected), key=repr)


def test_key_reports_match_python(spark, data_root):
    for folder in _folders(data_root):
        responses = _responses(spark, folder)
        census, upper, collisions = {}, set(), set()
        for r in responses:
            fields = brute.decode(r["body"])
            if fields is None:
                continue
            for key in fields:
                entry = census.setdefault(key, [0, r["requested_at"], r["requested_at"]])
                entry[0] += 1
                entry[1] = min(entry[1], r["requested_at"])
                entry[2] = max(entry[2], r["requested_at"])
                same = [k for k in fields if k.upper() == key.upper()]
                upper.add((r["request_id"], key, key.upper(), len(same) > 1))
                if len(same) > 1:
                    collisions.add((r["request_id"], r["title_id"], key.upper(), tuple(sorted(same))))
        got = {r["key"]: (r["n_records"], norm(r["first_seen"]), norm(r["last_seen"]))
               for r in enrichment.json_key_census(spark, folder).collect()}
        assert got == {k: (v[0], norm(v[1]), norm(v[2])) for k, v in census.items()}
        assert {tuple(r) for r in enrichment.upper_column_names(spark, folder).collect()} == upper
        assert {(r[0], r[1], r[2], tuple(r[3])) for r in
                enrichment.key_case_collisions(spark, folder).collect()} == collisions


# Response bodies made up for the test, including deliberately broken ones.
BODIES = [
    ('{"a":"1"}', {"a": "1"}),
    ('  {"R":[{"S":"x"}], "n": 1.50, "b": true, "z": null}\n', {"R": '[{"S":"x"}]', "n": "1.5", "b": "true", "z": None}),
    ('{"Title":"Amélie","Ratings":[{"Source":"ü"}]}', {"Title": "Amélie", "Ratings": '[{"Source":"ü"}]'}),
    ('{"a":"\\u00e9"}', {"a": "é"}),
    ('<html>bad gateway</html>', None),
    ('{"Title":"cut', None),
    ('', None),
    ('[1,2]', None),
    ('"text"', None),
    ('{"a":1} trailing', None),
    (None, None),
]


@pytest.mark.parametrize("body,expected", BODIES)
def test_decode_object_edge_cases(spark, body, expected):
    from marquee.functions.records import decode_object
    df = spark.createDataFrame([(body,)], "body string")
    value = df.select(decode_object("body").alias("m")).first()["m"]
    assert (None if value is None else dict(value)) == expected
    assert brute.decode(body) == expected


def test_type_filter_is_exact(spark):
    rows = [(1, "k", '{"Type":"movie"}'), (2, "k", '{"Type":"Movie"}'), (3, "k", '{"Type":" movie"}'),
            (4, "k", '{"type":"movie"}'), (5, "k", '{"Title":"x"}'), (6, "k", "<html>")]
    df = spark.createDataFrame(rows, "request_id long, title_id string, body string")
    assert [r.request_id for r in RO.type_filter(df).collect()] == [1]


def test_colliding_keys_first_in_body_fills_column(spark):
    df = spark.createDataFrame([(1, "k", '{"type":"a","Type":"movie","Extra":"x"}')],
                               "request_id long, title_id string, body string")
    row = RO.records_to_table(df).first()
    assert row["TYPE"] == "a"
    assert list(row["extra_keys"]) == ["EXTRA"]
    names = {(r.key, r.collides) for r in RO.upper_column_names(df).collect()}
    assert names == {("type", True), ("Type", True), ("Extra", False)}


def test_movie_records_flag_unknown_and_colliding_keys(spark):
    rows = [(1, "a", "2024-01-01 00:00:00", 200, '{"Type":"movie","Title":"x"}'),
            (2, "b", "2024-01-01 00:00:00", 200, '{"Type":"movie","Trailer":"t"}'),
            (3, "c", "2024-01-01 00:00:00", 200, '{"Type":"movie","type":"movie"}')]
    df = spark.createDataFrame(rows, "request_id long, title_id string, requested_at string, "
                                     "status_code int, body string").withColumn(
        "requested_at", F.to_timestamp("requested_at"))
    got = {r.title_id: (r.fits, list(r.unknown_keys)) for r in RO.movie_records(df).collect()}
    assert got == {"a": (True, []), "b": (False, ["TRAILER"]), "c": (False, ["TYPE"])}


def test_upper_case_columns_names_collisions(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Title string, Type string, imdbID string")
    assert RO.upper_case_columns(df).columns == ["TITLE", "TYPE", "IMDBID"]
    clash = spark.createDataFrame([("a", "b")], "Type string, type string")
    with pytest.raises(ValueError, match="Type"):
        RO.upper_case_columns(clash)


def test_rating_variants_report_drifting_keys(spark, tmp_path):
    import datetime as dt
    from marquee.sources.tables import API_RESPONSES
    t0 = dt.datetime(2024, 1, 1)
    # Answers made up for the test: tt1 drifts, tt2 is stable, tt3 is not a movie.
    body = '{"Type":"%s","imdbRating":"%s","imdbVotes":"%s"}'
    rows = [(1, "tt1", "u", t0, 200, body % ("movie", "7.1", "100"), None),
            (2, "tt1", "u", t0 + dt.timedelta(days=3), 200, body % ("movie", "7.2", "150"), None),
            (3, "tt1", "u", t0 + dt.timedelta(days=5), 200, body % ("movie", "7.2", "150"), None),
            (4, "tt2", "u", t0, 200, body % ("movie", "6.0", "10"), None),
            (5, "tt2", "u", t0 + dt.timedelta(days=1), 200, body % ("movie", "6.0", "10"), None),
            (6, "tt3", "u", t0, 200, body % ("series", "1.0", "1"), None),
            (7, "tt3", "u", t0, 200, body % ("series", "2.0", "1"), None)]
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    got = sorted(tuple(r) for r in enrichment.rating_variants(spark, str(tmp_path)).collect())
    assert got == [("tt1", "7.1", "100", 1, t0, t0),
                   ("tt1", "7.2", "150", 2, t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=5))]


def test_rating_changes_compare_answers_within_and_across_days(spark, tmp_path):
    # Made-up answers of one film: unchanged twice, changed at noon, unchanged overnight, changed days later.
    answers = [("2024-06-01 08:00", 1, "7.0"), ("2024-06-01 09:00", 2, "7.0"), ("2024-06-01 12:00", 3, "7.1"),
               ("2024-06-02 08:00", 4, "7.1"), ("2024-06-05 08:00", 6, "7.3"), ("2024-06-05 08:00", 5, "7.2")]
    rows = [(n, "tt0000001", at, 200, '{"Type": "movie", "imdbRating": "%s", "imdbVotes": "10"}' % r) for at, n, r in answers]
    rows += [(7, "tt0000001", "2024-06-01 10:00", 500, None), (8, "tt0000001", "2024-06-01 11:00", 200, '{"Type": "series"}'),
             (9, "tt0000002", "2024-06-01 08:00", 200, '{"Type": "movie"}')]
    stored = spark.createDataFrame(rows, "request_id long, title_id string, at string, status_code int, body string").selectExpr(
        "request_id", "title_id", "'' AS request_url", "to_timestamp(at) AS requested_at", "status_code", "body",
        "CAST(NULL AS string) AS error")
    # Answers of both tables form one sequence.
    stored.where("request_id % 2 = 1").write.parquet(str(tmp_path / "api_responses.parquet"))
    stored.where("request_id % 2 = 0").write.parquet(str(tmp_path / "refresh_responses.parquet"))
    changes = ratings.rating_changes(spark, str(tmp_path)).selectExpr(
        "title_id", "answer_no", "date_format(previous_at, 'd H')", "date_format(changed_at, 'd H')", "old_rating", "new_rating")
    assert sorted(map(tuple, changes.collect())) == [
        ("tt0000001", 3, "1 9", "1 12", "7.0", "7.1"), ("tt0000001", 5, "2 8", "5 8", "7.1", "7.2"),
        ("tt0000001", 6, "5 8", "5 8", "7.2", "7.3")]
