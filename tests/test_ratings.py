"""Ratings over time against lookups in plain Python."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest

import brute
from helpers import norm, rows_of
from marquee.plans import ratings
from marquee.plans.catalogue import catalogue_titles
from marquee.plans.listings import stored_listings
from marquee.sources.tables import read_table


def movie_answers(spark, folder):
    found = defaultdict(list)
    for source, table in enumerate(("api_responses", "refresh_responses")):
        for r in read_table(spark, folder, table).collect():
            fields = brute.decode(r.body)
            if r.status_code == 200 and fields is not None and fields.get("Type") == "movie":
                found[r.title_id].append((r.requested_at, r.request_id, source, fields.get("imdbRating"), fields.get("imdbVotes")))
    return found


def typed(rating, votes):
    plain = (votes or "").replace(",", "")
    return (float(rating) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating or "") else None,
            int(plain) if re.fullmatch("[0-9]+", plain) else None)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_showings_carry_the_latest_earlier_answer(spark, data_root, table):
    folder = os.path.join(data_root, table)
    answers, keys = movie_answers(spark, folder), defaultdict(set)
    for r in catalogue_titles(read_table(spark, folder, "catalogue")).collect():
        keys[r.title].add(r.title_id)
    expected = []
    for r in stored_listings(spark, folder).collect():
        key = min(keys[r.title]) if len(keys[r.title]) == 1 else None
        last = max((a for a in answers.get(key, ()) if a[0] <= r.fetched_at), key=lambda a: a[:3], default=None)
        expected.append((r.page_id, r.title, r.cinema_id, r.fetched_at, len(keys[r.title]), key,
                         *((last[0], *typed(*last[3:])) if last else (None, None, None))))
    assert rows_of(ratings.showing_ratings(spark, folder)) == sorted((tuple(map(norm, r)) for r in expected), key=repr)


def test_ties_and_a_key_with_many_answers_in_a_day(spark):
    """Made-up answers at few distinct times, so that many tie with each other and with a showing."""
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, 22)
    answers = {("k" + str(rng.randrange(2)), start + dt.timedelta(hours=rng.randrange(60)), rng.randrange(6), rng.randrange(2),
                str(rng.randrange(9))) for _ in range(80)}
    answers = {a[:4]: a for a in answers}.values()
    facts = spark.createDataFrame([(k, (t, i, s, r, "1,000")) for k, t, i, s, r in answers],
                                  "title_id string, answer struct<requested_at timestamp, request_id long, source int, "
                                  "imdb_rating string, imdb_votes string>")
    listed = [(i, f"T{i % 3}", 1, start + dt.timedelta(hours=i - 3)) for i in range(70)]
    shown = spark.createDataFrame(listed, "page_id long, title string, cinema_id int, fetched_at timestamp")
    catalogue = spark.createDataFrame([("k0", "T0"), ("k1", " T1")], "title_id string, title string")
    expected = {}
    for page, title, _, at in listed:
        before = [a[1:] for a in answers if "T" + a[0][1:] == title and a[1] <= at]
        expected[page] = float(max(before)[3]) if before else None
    assert {r.page_id: r.imdb_rating for r in ratings.rated_showings(shown, catalogue, facts).collect()} == expected


def test_no_window_sees_all_rows_of_a_key(spark, data_root):
    plan = ratings.rating_changes(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("day" in line for line in windows)
