"""Listing jobs: titles shown on fetched cinema pages, their history, and how
they match the catalogue and its ratings.

Every job starts from :func:`listed_titles`, the one step that runs Python
(the page parser) on executors; everything after it is joins and aggregates.
Pages are reduced to small ``(page, title)`` rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.keys import request_url
from marquee.functions.text import loose_form_udf
from marquee.functions.times import utc_date
from marquee.operators.listings import listed_titles, select_page_elements
from marquee.operators.sets import new_rows_anti_join
from marquee.plans.catalogue import catalogue_titles
from marquee.plans.enrichment import backlog_keys, typed_details
from marquee.session import run_dir
from marquee.sources import store
from marquee.sources.tables import read_table


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "listing_pages")


def status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages with HTTP status 200; their html may still be null or empty."""
    return _pages(spark, tables_dir).where(F.col("status_code") == 200)


STATUS_FILTER_SQL = "SELECT * FROM listing_pages WHERE status_code = 200"


def html_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``div.poster__footer`` of every stored page, with position and nesting depth."""
    elements = select_page_elements(_pages(spark, tables_dir), ["page_id"])
    return elements.select("page_id", "pos", "depth")


def html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The untrimmed text of every ``div.poster__footer`` of every stored page."""
    elements = select_page_elements(_pages(spark, tables_dir), ["page_id"])
    return elements.select("page_id", "pos", "text")


def listing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles listed on each successful page, in page order, duplicates kept."""
    return listed_titles(_pages(spark, tables_dir), ["page_id", "cinema_id"])


def listing_rows(pages: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Listed titles with cinema name and fetch time: the rows of the listings table.

    The cinemas table is a fixed, small dimension, so it is broadcast.
    """
    listed = listed_titles(pages, ["page_id", "cinema_id", "fetched_at"])
    names = F.broadcast(cinemas.select("cinema_id", F.col("name").alias("cinema_name")))
    return listed.join(names, "cinema_id", "left").select(
        "page_id", "cinema_id", "cinema_name", F.col("fetched_at").alias("scrape_at"), "pos", "title")


def listing_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings-table rows for every stored page."""
    return listing_rows(_pages(spark, tables_dir), read_table(spark, tables_dir, "cinemas"))


def _listed(spark, tables_dir, carry=("page_id", "cinema_id")):
    return listed_titles(_pages(spark, tables_dir), list(carry))


def title_page_counts(listed: DataFrame) -> DataFrame:
    """``(title, n_pages)``: distinct pages listing each title."""
    return listed.groupBy("title").agg(F.count_distinct("page_id").alias("n_pages"))


def listing_catalogue_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct listed title with every catalogue key stored under exactly that title."""
    counts = title_page_counts(_listed(spark, tables_dir))
    candidates = catalogue_titles(read_table(spark, tables_dir, "catalogue"))
    return counts.join(candidates, "title").select("title", "title_id", "n_pages")


def pages_per_key(listed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(title_id, n_pages)``: the distinct pages that list any title stored with the key.

    Pages are counted once for each title, or set of titles, that keys have, never
    once more for each key: a title can be on most pages and belong to many keys.
    """
    pages = listed.select("title", "page_id").distinct()
    counts = pages.groupBy("title").agg(F.count(F.lit(1)).alias("n_pages"))
    keys = catalogue_titles(catalogue).join(counts, "title").groupBy("title_id").agg(
        F.array_sort(F.collect_list("title")).alias("titles"), F.max("n_pages").alias("n_pages"))
    several = keys.where(F.size("titles") > 1).select("title_id", "titles")
    together = several.select("titles").distinct().select("titles", F.explode("titles").alias("title")).join(
        pages, "title").groupBy("titles").agg(F.count_distinct("page_id").alias("n_pages"))
    return keys.where(F.size("titles") == 1).select("title_id", "n_pages").unionByName(
        several.join(together, "titles").select("title_id", "n_pages"))


def matched_details_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog keys whose titles are listed now: the work list to request first."""
    catalogue = read_table(spark, tables_dir, "catalogue")
    details = read_table(spark, tables_dir, "movie_details")
    responses = read_table(spark, tables_dir, "api_responses")
    per_key = pages_per_key(_listed(spark, tables_dir), catalogue)
    backlog = backlog_keys(catalogue, details, responses)
    return per_key.join(backlog, "title_id", "left_semi").select(
        "title_id", "n_pages", request_url("title_id").alias("request_url"))


def best_details(details: DataFrame) -> DataFrame:
    """Per key, the typed details row with the best rating, then votes, then year."""
    typed = typed_details(details)
    best = typed.groupBy("imdbid").agg(F.max(F.struct("imdb_rating", "imdb_votes", "year")).alias("_b"))
    return best.select(F.col("imdbid").alias("title_id"), "_b.year", "_b.imdb_rating", "_b.imdb_votes")


def now_playing_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films showing, matched to catalogue keys by exact title, with their ratings."""
    titles = _listed(spark, tables_dir).select("title").distinct()
    candidates = catalogue_titles(read_table(spark, tables_dir, "catalogue"))
    matched = titles.join(candidates, "title")
    rated = best_details(read_table(spark, tables_dir, "movie_details"))
    return matched.join(rated, "title_id", "left").select(
        "title", "title_id", "year", "imdb_rating", "imdb_votes")


def unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed titles that match no catalogue title, with how widely they were listed."""
    listed = _listed(spark, tables_dir)
    candidates = catalogue_titles(read_table(spark, tables_dir, "catalogue")).select("title")
    per_title = listed.groupBy("title").agg(F.count_distinct("page_id").alias("n_pages"),
                                           F.count_distinct("cinema_id").alias("n_cinemas"))
    return new_rows_anti_join(per_title, candidates, "title")


def listing_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each listed title was shown."""
    listed = _listed(spark, tables_dir, ("page_id", "cinema_id", "fetched_at"))
    return listed.groupBy("title").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("page_id").alias("n_pages"), F.count_distinct("cinema_id").alias("n_cinemas"),
        F.count_distinct(utc_date("fetched_at")).alias("n_days"))


def page_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per cinema and UTC day."""
    pages = _pages(spark, tables_dir)
    ok = (F.col("status_code") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    per_day = pages.groupBy("cinema_id", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(ok).alias("n_ok"))
    return per_day.withColumn("n_failed", F.col("n_pages") - F.col("n_ok"))


PAGE_STATUS_SUMMARY_SQL = """
SELECT cinema_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_pages,
       count(*) FILTER (WHERE status_code = 200 AND html IS NOT NULL AND html <> '') AS n_ok,
       count(*) - count(*) FILTER (WHERE status_code = 200 AND html IS NOT NULL AND html <> '') AS n_failed
FROM listing_pages GROUP BY 1, 2"""


def stored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed titles with page and fetch time, parsed once and stored for reports that read them twice."""
    listed = _listed(spark, tables_dir, ("page_id", "cinema_id", "fetched_at"))
    return store.stage(spark, listed.drop("pos").distinct(), run_dir(spark, "listed-titles"))


def with_page_numbers(titles: DataFrame) -> DataFrame:
    """Add ``seq``, the page's number at its cinema in fetch order, and ``next_page``, the page after it.

    Only pages that list something count. The window over a cinema sees one
    small row per page; the titles themselves are never gathered by cinema.
    """
    page = ["cinema_id", "page_id", "fetched_at"]
    in_order = Window.partitionBy("cinema_id").orderBy("fetched_at", "page_id")
    pages = titles.select(*page).distinct().select(
        *page, F.row_number().over(in_order).alias("seq"),
        F.lead(F.struct("page_id", "fetched_at")).over(in_order).alias("next_page"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}")) for c in page]
    return titles.alias("t").join(pages.alias("p"), same).select("t.*", "p.seq", "p.next_page")


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added or dropped at each cinema between consecutive listing pages."""
    return title_changes(stored_listings(spark, tables_dir))


def title_changes(listed: DataFrame) -> DataFrame:
    """Per cinema, titles that appear or disappear from one listing page to the next.

    Per (cinema, title), the previous and next page numbers where the title
    appears tell whether it was added on this page or dropped on the next.
    """
    numbered = with_page_numbers(listed.select("cinema_id", "page_id", "fetched_at", "title").distinct())
    per_title = Window.partitionBy("cinema_id", "title").orderBy("seq")
    marked = numbered.withColumns({"prev_seq": F.lag("seq").over(per_title), "next_seq": F.lead("seq").over(per_title)})
    is_added = (F.col("seq") > 1) & (F.coalesce("prev_seq", F.lit(0)) != F.col("seq") - 1)
    is_dropped = F.col("next_page").isNotNull() & (F.coalesce("next_seq", F.lit(-1)) != F.col("seq") + 1)
    added = F.when(is_added, F.struct("page_id", "fetched_at", F.lit("added").alias("change")))
    dropped = F.when(is_dropped, F.struct("next_page.page_id", "next_page.fetched_at", F.lit("dropped").alias("change")))
    events = F.filter(F.array(added, dropped), lambda e: e.isNotNull())
    exploded = marked.select("cinema_id", "title", F.explode(events).alias("e"))
    return exploded.select("cinema_id", "e.page_id", "e.fetched_at", "title", "e.change")


def top_rated_now_playing(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """For each cinema's latest listing, its five best-rated matched films."""
    listed = stored_listings(spark, tables_dir)
    latest = listed.groupBy("cinema_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("page"))
    on_latest = F.col("t.cinema_id").eqNullSafe(F.col("l.cinema_id")) & (F.col("t.page_id") == F.col("l.page.page_id"))
    shown = listed.alias("t").join(latest.alias("l"), on_latest).select("t.cinema_id", "t.page_id", "t.title").distinct()
    candidates = catalogue_titles(read_table(spark, tables_dir, "catalogue"))
    typed = typed_details(read_table(spark, tables_dir, "movie_details"))
    ratings = typed.groupBy("imdbid").agg(F.max("imdb_rating").alias("imdb_rating")).where(
        F.col("imdb_rating").isNotNull()).withColumnRenamed("imdbid", "title_id")
    rated = shown.join(candidates, "title").join(ratings, "title_id")
    order = Window.partitionBy("cinema_id").orderBy(F.col("imdb_rating").desc(), "title_id", "title")
    ranked = rated.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("cinema_id", "page_id", "rank", "title", "title_id", "imdb_rating")


def listing_match_casefold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed titles matched to catalogue titles ignoring case, Unicode form and spacing.

    Both sides are reduced to distinct titles before the Python normaliser
    runs, and the join is an equi-join on the normal form.
    """
    counts = title_page_counts(_listed(spark, tables_dir))
    listed = counts.withColumn("form", loose_form_udf(F.col("title")))
    catalogue = read_table(spark, tables_dir, "catalogue").where(F.col("title").isNotNull())
    stored = catalogue.select("title_id", F.col("title").alias("stored")).distinct()
    stored = stored.withColumn("form", loose_form_udf(F.col("stored")))
    matched = listed.join(stored, "form")
    return matched.select("title", "title_id", "n_pages").distinct()


def listing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive listings of a title at a cinema.

    A cinema's pages that list something are numbered in fetch order; a run
    is a maximal stretch of consecutive such pages that all list the title.
    """
    return title_runs(stored_listings(spark, tables_dir))


def title_runs(listed: DataFrame) -> DataFrame:
    """Runs of consecutive listing pages per (cinema, title) from listed-title rows.

    Page number minus the title's own row number is constant within a run
    (gaps and islands).
    """
    numbered = with_page_numbers(listed.select("cinema_id", "page_id", "fetched_at", "title").distinct())
    island = F.col("seq") - F.row_number().over(Window.partitionBy("cinema_id", "title").orderBy("seq"))
    runs = numbered.withColumn("island", island).groupBy("cinema_id", "title", "island").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_pages"))
    return runs.select("cinema_id", "title", "first_seen", "last_seen", "n_pages")
