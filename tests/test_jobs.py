"""The writing jobs on small tables: ingest, landing, rebuild, repair, the backlog
drain and the streaming jobs."""

import datetime as dt
import os
import uuid

from marquee.functions.records import DETAIL_COLUMNS
from marquee.sources import store
from marquee.sources.tables import API_RESPONSES, TITLE_AKAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _akas(spark, rows):
    full = [(tid, "1", title, None, None, None, None, flag, f, n, landed) for tid, title, flag, f, n, landed in rows]
    return spark.createDataFrame(full, TITLE_AKAS)


def _table(spark, tmp_dir, df, prefix="t"):
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    store.create_table(spark, name, df, os.path.join(tmp_dir, name))
    return name


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, k, f"http://a/?i={k}", T0 + dt.timedelta(hours=h), s, b, None) for i, k, h, s, b in rows],
        API_RESPONSES)


# A movie answer made up for the test.
MOVIE = '{"Title":"%s","Type":"movie","imdbID":"%s","Ratings":[{"Source":"a","Value":"7/10"}]}'


def test_evolving_append_adds_new_columns(spark, tmp_dir):
    table = _table(spark, tmp_dir, spark.createDataFrame([("a", "1999")], "TITLE string, YEAR string"))
    added = store.append_evolving(spark, spark.createDataFrame([("b", "t.mp4")], "TITLE string, TRAILER string"), table)
    assert added == ["TRAILER"]
    assert spark.table(table).columns == ["TITLE", "YEAR", "TRAILER"]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("a", "1999", None), ("b", None, "t.mp4")]
