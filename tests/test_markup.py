"""Listing extraction rules: which elements match, their order, depth and text."""

import pytest

from marquee.functions.markup import select_elements
from marquee.operators.listings import listed_titles, select_page_elements


# All pages below are made-up markup for the test.


def texts(html):
    return [t for _, _, t in select_elements(html)]


def test_class_token_must_match_whole_token_on_a_div():
    html = ('<div class="x poster__footer">A</div><div class="poster__footer-x">no</div>'
            '<span class="poster__footer">no</span><div class="POSTER__FOOTER">no</div>'
            '<div class="\tposter__footer\n other">B</div>')
    assert texts(html) == ["A", "B"]


def test_nested_matches_each_give_a_row_in_start_tag_order():
    html = '<div class="poster__footer">Out<div class="poster__footer">In</div>er</div>'
    assert select_elements(html) == [(1, 0, "OutIner"), (2, 1, "In")]


def test_text_decodes_references_and_skips_comments_scripts_styles():
    html = ('<div class="poster__footer"><b>A</b> &amp; B<!-- c --> &#39;x&#39;&nbsp;'
            '<script>var a = "<div class=\'poster__footer\'>no</div>";</script><style>p{}</style></div>')
    assert texts(html) == ["A & B 'x'\xa0"]


def test_markup_inside_comments_and_scripts_is_not_markup():
    html = '<!-- <div class="poster__footer">no</div> --><script>"</p><div class=poster__footer>"</script>'
    assert texts(html) == []


def test_unclosed_and_stray_tags_and_void_elements():
    html = ('<p>open paragraph<div class="poster__footer">A<br>B<img src=x></span></div>'
            '<div class="poster__footer">C<p>still inside</div>after')
    assert texts(html) == ["AB", "Cstill inside"]


def test_unclosed_match_runs_to_end_of_page():
    assert texts('<div class="poster__footer">tail') == ["tail"]


def test_self_closing_div_is_empty():
    assert texts('<div class="poster__footer"/>x') == [""]


@pytest.mark.parametrize("html", [None, "", "no markup at all", "<html><body></body></html>"])
def test_pages_without_matches(html):
    assert select_elements(html) == []


def test_spark_operator_numbers_pages_independently(spark):
    pages = spark.createDataFrame(
        [(1, 1, 200, '<div class="poster__footer">\n A  b \xa0</div><div class="poster__footer">A  b</div>'),
         (2, 1, 200, '<div class="poster__footer"><div class="poster__footer">x</div></div>'),
         (3, 2, 404, '<div class="poster__footer">error page</div>'),
         (4, 2, 200, None), (5, 2, 200, "")],
        "page_id long, cinema_id int, status_code int, html string")
    elements = {(r.page_id, r.pos, r.depth) for r in select_page_elements(pages, ["page_id"]).collect()}
    assert elements == {(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 1), (3, 1, 0)}
    listed = sorted(tuple(r) for r in listed_titles(pages).collect())
    assert listed == [(1, 1, 1, "A  b"), (1, 1, 2, "A  b"), (2, 1, 1, "x"), (2, 1, 2, "x")]


def test_title_runs_match_a_plain_python_walk(spark):
    import datetime as dt
    import random

    from marquee.plans.listings import title_runs
    rng = random.Random(7)
    rows, page = [], 0
    for cinema in (1, 2):
        for day in range(12):
            page += 1
            shown = [t for t in "ABCD" if rng.random() < 0.6] or ["A"]
            for pos, title in enumerate(shown + shown[:1], start=1):  # a repeated title on the page
                rows.append((page, cinema, dt.datetime(2024, 1, 1 + day), pos, title))
    listed = spark.createDataFrame(rows, "page_id long, cinema_id int, fetched_at timestamp, pos int, title string")
    expected = set()
    for cinema in (1, 2):
        pages = sorted({(r[2], r[0]) for r in rows if r[1] == cinema})
        for title in "ABCD":
            run = []
            for fetched, pid in pages + [(None, None)]:
                if pid is not None and any(r[0] == pid and r[4] == title for r in rows):
                    run.append(fetched)
                elif run:
                    expected.add((cinema, title, run[0], run[-1], len(run)))
                    run = []
    got = {tuple(r) for r in title_runs(listed).collect()}
    assert got == expected


def test_fetch_times_keep_their_instant_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    pages = spark.sql("""SELECT id AS page_id, timestamp_micros(IF(id = 2, NULL, 1729989000123456 + id * 3600000000)) AS fetched_at,
                         '<div class="poster__footer">Film</div>' AS html FROM range(3)""")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")  # 27 October 2024 has the hour from 2 to 3 twice
        rows = select_page_elements(pages, ["page_id", "fetched_at"]).selectExpr("page_id", "unix_micros(fetched_at)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, rows)) == [(0, 1729989000123456), (1, 1729992600123456), (2, None)]
