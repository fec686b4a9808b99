"""How far each title key has come on its way from a landed file to a rating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import records as R
from marquee.functions.keys import is_original, validated_key
from marquee.operators.records import with_fields
from marquee.plans.enrichment import _OBJECT_BODY_SQL, detail_keys
from marquee.sources.tables import read_table

TIMES = ["landed_at", "original_at", "loaded_at", "requested_at", "answered_at", "movie_at"]


def key_events(akas: DataFrame, catalogue: DataFrame, details: DataFrame, *responses: DataFrame) -> DataFrame:
    """Per key of any table, when it first reached each step, and its requests and detail rows.

    Every table gives rows of the same few columns and one aggregate covers all,
    so a key that one table repeats millions of times is combined where it is read.
    """
    landed = akas.select(validated_key("titleId").alias("title_id"), "landed_at",
                         F.when(is_original("isOriginalTitle"), F.col("landed_at")).alias("original_at")).where("title_id is not null")
    answered = (F.col("status_code") == 200) & F.col("fields").isNotNull()
    requests = [with_fields(table).select(
        "title_id", "requested_at", F.when(answered, F.col("requested_at")).alias("answered_at"),
        F.when(answered & R.is_movie(F.col("fields")), F.col("requested_at")).alias("movie_at"), F.lit(1).alias("n_requests"))
        for table in responses]
    parts = [landed, catalogue.select("title_id", "loaded_at"), *requests, detail_keys(details).withColumn("n_details", F.lit(1))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("title_id").agg(*[F.min(c).alias(c) for c in TIMES], *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_requests", "n_details")])


def title_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title key through files, catalogue, requests and details."""
    return key_events(*(read_table(spark, tables_dir, name) for name in (
        "title_akas", "catalogue", "movie_details", "api_responses", "refresh_responses")))


TITLE_LIFECYCLE_SQL = rf"""
WITH r AS (
  SELECT title_id, requested_at, status_code = 200 AND b IS NOT NULL AS answered, json_extract_string(b, '$.Type') = 'movie' AS movie
  FROM (SELECT *, {_OBJECT_BODY_SQL} AS b FROM (FROM api_responses UNION ALL BY NAME FROM refresh_responses))),
e AS (
  SELECT regexp_extract(titleId, '^([A-Za-z]{{2}}\p{{Nd}}{{7,8}})\n?$', 1) AS title_id, landed_at,
         CASE WHEN regexp_full_match(isOriginalTitle, ' *\+?0*1 *') THEN landed_at END AS original_at
  FROM title_akas WHERE regexp_matches(titleId, '^[A-Za-z]{{2}}\p{{Nd}}{{7,8}}\n?$')
  UNION ALL BY NAME SELECT title_id, loaded_at FROM catalogue
  UNION ALL BY NAME SELECT IMDBID AS title_id, 1 AS n_details FROM movie_details
  UNION ALL BY NAME SELECT title_id, requested_at, CASE WHEN answered THEN requested_at END AS answered_at,
         CASE WHEN answered AND movie THEN requested_at END AS movie_at, 1 AS n_requests FROM r)
SELECT title_id, {", ".join(f"min({c}) AS {c}" for c in TIMES)},
       CAST(coalesce(sum(n_requests), 0) AS BIGINT) AS n_requests, CAST(coalesce(sum(n_details), 0) AS BIGINT) AS n_details
FROM e GROUP BY title_id"""
