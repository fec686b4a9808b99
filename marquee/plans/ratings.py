"""Ratings over time: how they change, and what they were when a film was shown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import timelines
from marquee.operators.records import movie_answers
from marquee.plans.catalogue import catalogue_titles
from marquee.plans.enrichment import _OBJECT_BODY_SQL, typed_votes
from marquee.plans.listings import stored_listings
from marquee.sources.tables import read_table


def stored_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie answers of first requests and refresh runs; the latter are later if all else is equal."""
    return movie_answers(read_table(spark, tables_dir, "api_responses"), read_table(spark, tables_dir, "refresh_responses"))


def plain_rating(text: Column) -> Column:
    """A rating written as digits with an optional decimal part, else null."""
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a film's rating or vote count between consecutive movie answers, as the service wrote them."""
    answers = timelines.with_previous(stored_answers(spark, tables_dir), "title_id", "answer", "requested_at")
    old, new = F.col("previous"), F.col("answer")
    changed = ~(old["imdb_rating"].eqNullSafe(new["imdb_rating"]) & old["imdb_votes"].eqNullSafe(new["imdb_votes"]))
    return answers.where(old.isNotNull() & changed).select(
        "title_id", F.col("number").cast("bigint").alias("answer_no"), old["requested_at"].alias("previous_at"),
        new["requested_at"].alias("changed_at"), old["imdb_rating"].alias("old_rating"), new["imdb_rating"].alias("new_rating"),
        old["imdb_votes"].alias("old_votes"), new["imdb_votes"].alias("new_votes"))


RATING_CHANGES_SQL = f"""
WITH r AS (SELECT *, 0 AS source FROM api_responses UNION ALL BY NAME SELECT *, 1 AS source FROM refresh_responses),
m AS (
  SELECT title_id, requested_at, request_id, source, json_extract_string(b, '$.imdbRating') AS rating,
         json_extract_string(b, '$.imdbVotes') AS votes
  FROM (SELECT *, {_OBJECT_BODY_SQL} AS b FROM r)
  WHERE status_code = 200 AND json_extract_string(b, '$.Type') = 'movie')
SELECT title_id, answer_no, previous_at, changed_at, old_rating, new_rating, old_votes, new_votes FROM (
  SELECT title_id, row_number() OVER w AS answer_no, lag(requested_at) OVER w AS previous_at, requested_at AS changed_at,
         lag(rating) OVER w AS old_rating, rating AS new_rating, lag(votes) OVER w AS old_votes, votes AS new_votes
  FROM m WINDOW w AS (PARTITION BY title_id ORDER BY requested_at, request_id, source))
WHERE answer_no > 1 AND (old_rating IS DISTINCT FROM new_rating OR old_votes IS DISTINCT FROM new_votes)"""


def rated_showings(listed: DataFrame, catalogue: DataFrame, answers: DataFrame) -> DataFrame:
    """Listed titles with the rating their film had when the page was fetched.

    ``listed`` has ``page_id, title, cinema_id, fetched_at``. A title is taken for
    a film if exactly one catalogue key is stored with it; ``n_keys`` tells how many
    are. Films without an earlier movie answer have no rating.
    """
    keys = catalogue_titles(catalogue).groupBy("title").agg(F.count(F.lit(1)).alias("n_keys"), F.min("title_id").alias("title_id"))
    shown = listed.join(keys, "title", "left").select(
        "page_id", "title", "cinema_id", "fetched_at", F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
        F.when(F.col("n_keys") == 1, F.col("title_id")).alias("title_id"))
    rated = timelines.as_of(shown.where("title_id is not null"), answers, "title_id", "fetched_at", "answer", "requested_at")
    unknown = shown.where("title_id is null").withColumn("answer", F.lit(None).cast(answers.schema["answer"].dataType))
    return rated.unionByName(unknown).select(
        *shown.columns, F.col("answer.requested_at").alias("rated_at"), plain_rating(F.col("answer.imdb_rating")).alias("imdb_rating"),
        typed_votes(F.col("answer.imdb_votes")).alias("imdb_votes"))


def showing_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film on every fetched listing with the rating it had at that time."""
    return rated_showings(stored_listings(spark, tables_dir), read_table(spark, tables_dir, "catalogue"),
                          stored_answers(spark, tables_dir))
