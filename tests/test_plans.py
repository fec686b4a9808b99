"""Properties of the physical plans that matter at scale."""

import os
import re

import pytest

from marquee.plans import catalogue, enrichment, listings
from marquee.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _python_steps(plan):
    return len(re.findall(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython", plan))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_catalogue_jobs_run_no_python(spark, folder):
    for job in (catalogue.titles_without_details, catalogue.akas_rejects, catalogue.stage_counts,
                catalogue.catalogue_from_files, enrichment.backlog_except_all, enrichment.records_to_table):
        assert _python_steps(_plan(job(spark, folder))) == 0, job.__name__


@pytest.mark.parametrize("job", [listings.listing_extract, listings.now_playing_ratings,
                                 listings.listing_title_history, listings.unmatched_listings],
                         ids=lambda j: j.__name__)
def test_listing_jobs_parse_pages_once(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert plan.count("MapInArrow") == 1
    assert len(re.findall(r"FileScan parquet [^\n]*listing_pages", plan)) == 1


@pytest.mark.parametrize("job", [listings.listing_changes, listings.listing_runs, listings.top_rated_now_playing],
                         ids=lambda j: j.__name__)
def test_reports_store_parsed_pages_and_never_gather_titles_by_cinema(spark, folder, job, monkeypatch):
    parsed, parse = [], listings.listed_titles

    def counted(*args):
        parsed.append(parse(*args))
        return parsed[-1]

    monkeypatch.setattr(listings, "listed_titles", counted)
    result = job(spark, folder)
    assert len(parsed) == 1 and _plan(parsed[0]).count("MapInArrow") == 1
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and "MapInArrow" not in plan and "listing_pages" not in plan
    lines = plan.split("\n")
    by_cinema = [i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(cinema_id#\d+, \d+\)", line)]
    # What is gathered by cinema alone is pages, or films already matched to their ratings.
    assert all("title#" not in lines[i + 1] or "imdb_rating#" in lines[i + 1] for i in by_cinema)


def test_each_body_is_parsed_once(spark, folder):
    from marquee.operators.records import movie_records
    plan = _plan(movie_records(read_table(spark, folder, "api_responses")))
    assert plan.count("from_json(") == 1


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(catalogue.titles_without_details(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<IMDBID:string>" in schemas
    assert all("landed_at" not in s and "region" not in s for s in schemas)
    plan = _plan(listings.listing_extract(spark, folder))
    assert "EqualTo(status_code,200)" in plan


def test_stage_counts_scan_raw_rows_once(spark, folder):
    plan = _plan(catalogue.stage_counts(spark, folder))
    assert len(re.findall(r"FileScan parquet [^\n]*title_akas", plan)) == 1


def test_raw_rows_are_not_sorted_to_find_new_keys(spark, folder):
    plan = _plan(catalogue.new_rows_anti_join_rows(spark, folder))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_title_coverage_deals_rows_out_before_it_groups_them(spark, folder):
    plan = catalogue.title_coverage(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [title_id" in plan.rpartition("Aggregate [")[2]
