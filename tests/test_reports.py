"""Reports without reference SQL, checked against plain Python over the stored tables."""

import json
import os
import re

from helpers import norm, rows_of
from marquee.plans import catalogue, enrichment
from marquee.sources.tables import read_table


def _folders(root):
    yield os.path.join(root, "sf0.01")
    if os.path.isdir(os.path.join(root, "odd")):
        yield os.path.join(root, "odd")


def _score(value):
    for pattern, scale in ((r"([0-9]+(?:\.[0-9]+)?)/10", 10.0), (r"([0-9]+(?:\.[0-9]+)?)/100", 1.0),
                           (r"([0-9]+(?:\.[0-9]+)?)%", 1.0)):
        m = re.fullmatch(pattern, value or "")
        if m:
            return float(m.group(1)) * scale
    return None


def test_ratings_by_source_matches_python(spark, data_root):
    for folder in _folders(data_root):
        expected = set()
        for row in read_table(spark, folder, "movie_details").collect():
            try:
                items = json.loads(row["RATINGS"]) if row["RATINGS"] is not None else None
            except ValueError:
                continue
            if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
                continue
            for item in items:
                source, value = item.get("Source"), item.get("Value")
                expected.add(norm((row["IMDBID"], source, value, _score(value))))
        got = {tuple(r) for r in rows_of(enrichment.ratings_by_source(spark, folder))}
        assert got == expected


def test_strip_whitespace_matches_python(spark, data_root):
    for folder in _folders(data_root):
        for r in catalogue.strip_whitespace(spark, folder).collect():
            assert r.stripped == (None if r.title is None else r.title.strip())


def test_ambiguous_titles_match_python(spark, data_root):
    for folder in _folders(data_root):
        keys = {}
        for r in read_table(spark, folder, "catalogue").collect():
            if r.title is not None:
                keys.setdefault(r.title.strip(), set()).add(r.title_id)
        expected = sorted(((t, len(k), tuple(sorted(k))) for t, k in keys.items() if len(k) > 1), key=repr)
        assert rows_of(catalogue.ambiguous_titles(spark, folder)) == expected
