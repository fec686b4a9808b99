"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same tables: at sf0.01 and on the small table copy with odd rows."""

import os

import pytest

from helpers import duck, rows_of
from marquee.plans import catalogue, enrichment, lifecycle, listings, ratings

CASES = [
    (catalogue.flag_filter, catalogue.FLAG_FILTER_SQL),
    (catalogue.project_columns, catalogue.PROJECT_COLUMNS_SQL),
    (catalogue.drop_null_keys, catalogue.DROP_NULL_KEYS_SQL),
    (catalogue.valid_key_filter, catalogue.VALID_KEY_FILTER_SQL),
    (catalogue.rename_columns, catalogue.RENAME_COLUMNS_SQL),
    (catalogue.new_rows_anti_join_rows, catalogue.NEW_ROWS_ANTI_JOIN_SQL),
    (catalogue.dedup_keep_first, catalogue.DEDUP_KEEP_FIRST_SQL),
    (catalogue.regex_match_or_null, catalogue.REGEX_MATCH_OR_NULL_SQL),
    (catalogue.preview_rows, catalogue.PREVIEW_ROWS_SQL),
    (catalogue.titles_without_details, catalogue.TITLES_WITHOUT_DETAILS_SQL),
    (catalogue.stage_counts, catalogue.STAGE_COUNTS_SQL),
    (catalogue.akas_rejects, catalogue.AKAS_REJECTS_SQL),
    (catalogue.reject_reason_counts, catalogue.REJECT_REASON_COUNTS_SQL),
    (catalogue.original_title_conflicts, catalogue.ORIGINAL_TITLE_CONFLICTS_SQL),
    (catalogue.late_files, catalogue.LATE_FILES_SQL),
    (catalogue.table_scan, catalogue.TABLE_SCAN_SQL),
    (catalogue.catalogue_preview, catalogue.CATALOGUE_PREVIEW_SQL),
    (catalogue.catalogue_duplicates, catalogue.CATALOGUE_DUPLICATES_SQL),
    (catalogue.catalogue_from_files, catalogue.CATALOGUE_REBUILD_SQL),
    (catalogue.is_empty, catalogue.IS_EMPTY_SQL),
    (catalogue.catalogue_growth, catalogue.CATALOGUE_GROWTH_SQL),
    (catalogue.title_coverage, catalogue.TITLE_COVERAGE_SQL),
    (catalogue.ingest_order_conflicts, catalogue.INGEST_ORDER_CONFLICTS_SQL),
    (enrichment.backlog_except_all, enrichment.BACKLOG_EXCEPT_ALL_SQL),
    (enrichment.sample_bernoulli, enrichment.SAMPLE_BERNOULLI_SQL),
    (enrichment.sample_exact, enrichment.SAMPLE_EXACT_SQL),
    (enrichment.quota_fetch_plan, enrichment.QUOTA_FETCH_PLAN_SQL),
    (enrichment.query_scan_details, enrichment.QUERY_SCAN_SQL),
    (enrichment.retry_candidates, enrichment.RETRY_CANDIDATES_SQL),
    (enrichment.movie_catalogue, enrichment.MOVIE_CATALOGUE_SQL),
    (enrichment.settled_keys, enrichment.SETTLED_KEYS_SQL),
    (enrichment.type_filter, enrichment.TYPE_FILTER_SQL),
    (enrichment.rating_variants, enrichment.RATING_VARIANTS_SQL),
    (lifecycle.title_lifecycle, lifecycle.TITLE_LIFECYCLE_SQL),
    (ratings.rating_changes, ratings.RATING_CHANGES_SQL),
    (enrichment.daily_request_usage, enrichment.DAILY_REQUEST_USAGE_SQL),
    (enrichment.credential_redaction, enrichment.CREDENTIAL_REDACTION_SQL),
    (enrichment.details_duplicates, enrichment.DETAILS_DUPLICATES_SQL),
    (enrichment.movie_ratings, enrichment.MOVIE_RATINGS_SQL),
    (listings.status_filter, listings.STATUS_FILTER_SQL),
    (listings.page_status_summary, listings.PAGE_STATUS_SUMMARY_SQL),
]


def _folders(root):
    yield os.path.join(root, "sf0.01")
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        yield odd


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    for folder in _folders(data_root):
        df = job(spark, folder)
        columns, expected = duck(folder, sql)
        assert df.columns == columns
        assert rows_of(df) == expected, folder


def test_catalogue_ingest_rows_match_sql(spark, data_root):
    from marquee.sources.tables import read_table
    for folder in _folders(data_root):
        df = catalogue.catalogue_rows_to_add(read_table(spark, folder, "title_akas"),
                                             read_table(spark, folder, "catalogue"))
        _, expected = duck(folder, catalogue.CATALOGUE_INGEST_SQL)
        assert rows_of(df) == expected


def test_catalogue_repair_rows_match_sql(spark, data_root):
    from marquee.sources.tables import read_table
    for folder in _folders(data_root):
        df = catalogue.earliest_row_per_key(read_table(spark, folder, "catalogue"))
        _, expected = duck(folder, catalogue.CATALOGUE_REPAIR_SQL)
        assert rows_of(df) == expected
