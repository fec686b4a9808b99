"""Enrichment jobs: which keys still need details, which to request, what the
stored lookup responses hold, and how movie records land in the details table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import records as R
from marquee.functions.keys import request_url
from marquee.functions.times import utc_date
from marquee.operators import records as RO
from marquee.operators import sampling
from marquee.operators.sets import except_all_counts, expand_copies, new_rows_anti_join
from marquee.plans.catalogue import earliest_row_per_key
from marquee.sources.tables import query_scan, read_table

# Requests the lookup service allows per UTC day.
DAILY_QUOTA = 1000
# Keys drawn per enrichment round.
ROUND_SIZE = 50
SAMPLE_SEED = "0"

_OBJECT_SQL = "(coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false))"


def settled_keys_of(responses: DataFrame) -> DataFrame:
    """Distinct keys with a status-200 response whose body is a JSON object."""
    settled = R.is_settled(F.col("status_code"), R.decode_object("body"))
    return responses.where(settled).select("title_id").distinct()


def backlog_keys(catalogue: DataFrame, details: DataFrame,
                 responses: DataFrame | None = None) -> DataFrame:
    """Distinct catalogue keys without landed details (and, given responses, not settled)."""
    keys = catalogue.select("title_id").distinct()
    keys = new_rows_anti_join(keys, details, "title_id", "IMDBID")
    if responses is not None:
        keys = new_rows_anti_join(keys, settled_keys_of(responses), "title_id")
    return keys


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def backlog_except_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys minus landed detail keys as multisets, with remaining copies."""
    catalogue, details = _tables(spark, tables_dir, "catalogue", "movie_details")
    return except_all_counts(catalogue, details, "title_id", "IMDBID")


BACKLOG_EXCEPT_ALL_SQL = """
SELECT title_id, count(*) AS copies FROM (
  SELECT title_id FROM catalogue EXCEPT ALL SELECT IMDBID FROM movie_details)
GROUP BY title_id"""


def sample_bernoulli(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 50 backlog keys, each kept by a hash of seed and key."""
    catalogue, details = _tables(spark, tables_dir, "catalogue", "movie_details")
    return sampling.sample_bernoulli(backlog_keys(catalogue, details), "title_id",
                                     ROUND_SIZE, SAMPLE_SEED)


SAMPLE_BERNOULLI_SQL = """
WITH b AS (SELECT DISTINCT title_id FROM catalogue
           WHERE title_id NOT IN (SELECT IMDBID FROM movie_details)),
u AS (SELECT title_id, ('0x' || substr(md5('0:' || title_id), 1, 8))::BIGINT AS u FROM b)
SELECT title_id, u FROM u
WHERE u::HUGEINT * (SELECT count(*) FROM b) < 4294967296::HUGEINT * 50"""


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly min(50, backlog) keys with the smallest md5(seed:key), ranked."""
    catalogue, details = _tables(spark, tables_dir, "catalogue", "movie_details")
    return sampling.sample_exact(backlog_keys(catalogue, details), "title_id",
                                 ROUND_SIZE, SAMPLE_SEED)


SAMPLE_EXACT_SQL = """
WITH b AS (SELECT DISTINCT title_id FROM catalogue
           WHERE title_id NOT IN (SELECT IMDBID FROM movie_details))
SELECT title_id, md5('0:' || title_id) AS digest,
       CAST(row_number() OVER (ORDER BY md5('0:' || title_id), title_id) AS INTEGER) AS rank
FROM b ORDER BY digest, title_id LIMIT 50"""


def backlog_sample_unseeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unseeded draw of about 50 rows of the multiset backlog, the classic per-round sample."""
    catalogue, details = _tables(spark, tables_dir, "catalogue", "movie_details")
    backlog = expand_copies(except_all_counts(catalogue, details, "title_id", "IMDBID"), "title_id")
    return sampling.sample_fraction(backlog, ROUND_SIZE)


def requests_on(responses: DataFrame, day: dt.date) -> DataFrame:
    return responses.where(utc_date("requested_at") == F.lit(day))


def keys_within_quota(catalogue: DataFrame, details: DataFrame, responses: DataFrame, day: dt.date,
                      quota: int = DAILY_QUOTA, seed: str = SAMPLE_SEED) -> DataFrame:
    """The backlog's smallest digests, as many as the day's stored attempts leave of the quota.

    The attempts are counted first (one number reaches the driver) so the plan
    is a bounded top-n rather than a ranking of the whole backlog.
    """
    budget = max(quota - requests_on(responses, day).count(), 0)
    return sampling.sample_exact(backlog_keys(catalogue, details, responses), "title_id", budget, seed).select(
        "title_id", "rank", "digest")


def quota_fetch_plan(spark: SparkSession, tables_dir: str,
                     day: dt.date = dt.date(2024, 6, 30), quota: int = DAILY_QUOTA,
                     seed: str = SAMPLE_SEED) -> DataFrame:
    """Today's keys to request, within what the daily quota leaves."""
    tables = _tables(spark, tables_dir, "catalogue", "movie_details", "api_responses")
    return keys_within_quota(*tables, day, quota, seed)


QUOTA_FETCH_PLAN_SQL = f"""
WITH settled AS (SELECT DISTINCT title_id FROM api_responses
                 WHERE status_code = 200 AND {_OBJECT_SQL}),
c AS (SELECT DISTINCT title_id FROM catalogue
      WHERE title_id NOT IN (SELECT IMDBID FROM movie_details)
        AND title_id NOT IN (SELECT title_id FROM settled)),
used AS (SELECT count(*) AS n FROM api_responses
         WHERE CAST(timezone('UTC', requested_at) AS DATE) = DATE '2024-06-30')
SELECT title_id, CAST(rank AS INTEGER) AS rank, digest FROM (
  SELECT title_id, md5('0:' || title_id) AS digest,
         row_number() OVER (ORDER BY md5('0:' || title_id), title_id) AS rank FROM c)
WHERE rank <= (SELECT greatest(1000 - n, 0) FROM used)"""


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup URL of every distinct catalogue key, without the credential."""
    keys = read_table(spark, tables_dir, "catalogue").select("title_id").distinct()
    return keys.select("title_id", request_url("title_id").alias("url"))


def query_scan_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller SQL over the details table, its one column named ``titleId``."""
    details = read_table(spark, tables_dir, "movie_details")
    return query_scan(spark, "select IMDBID from movie_details", {"movie_details": details},
                      "titleId")


QUERY_SCAN_SQL = "SELECT IMDBID AS titleId FROM movie_details"


# ---------------------------------------------------------------- stored responses

def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "api_responses")


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response body decoded to a map of its top-level keys, or flagged malformed."""
    return RO.json_decode(_responses(spark, tables_dir))


def type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose body is a JSON object with "Type" exactly movie."""
    return RO.type_filter(_responses(spark, tables_dir)).select("request_id", "title_id", "body")


def upper_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key of every JSON body with its column name and collision flag."""
    return RO.upper_column_names(_responses(spark, tables_dir))


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON object body as one wide row of detail columns plus its extra keys."""
    return RO.records_to_table(_responses(spark, tables_dir))


def key_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies whose keys collide once upper-cased, one row per colliding group."""
    return RO.key_case_collisions(_responses(spark, tables_dir))


def json_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level body keys with how many records carry them and when they were first and last seen."""
    decoded = RO.with_fields(_responses(spark, tables_dir)).where(F.col("fields").isNotNull())
    keys = decoded.select("requested_at", F.explode(F.map_keys("fields")).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"),
                                   F.min("requested_at").alias("first_seen"),
                                   F.max("requested_at").alias("last_seen"))


def outcome_of(status: Column, fields: Column) -> Column:
    """The outcome class of one stored response; the first rule that applies wins."""
    return (F.when(status.isNull(), F.lit("transport_error"))
            .when(status.isin(401, 429), F.lit("rate_limited"))
            .when(status != 200, F.lit("http_error"))
            .when(fields.isNull(), F.lit("malformed"))
            .when(F.try_element_at(fields, F.lit("Response")) == F.lit("False"), F.lit("api_error"))
            .when(R.is_movie(fields), F.lit("movie"))
            .otherwise(F.lit("other_type")))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored response classified by outcome."""
    responses = _responses(spark, tables_dir)
    return responses.select("request_id", "title_id", "requested_at",
                            outcome_of(F.col("status_code"), R.decode_object("body")).alias("outcome"))


def settled_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose lookup is settled, when, and whether any settling answer was a movie."""
    responses = _responses(spark, tables_dir)
    fields = R.decode_object("body")
    settled = responses.where(R.is_settled(F.col("status_code"), fields)).select(
        "title_id", "requested_at", R.is_movie(fields).alias("movie"))
    per_key = settled.groupBy("title_id").agg(F.min("requested_at").alias("settled_at"),
                                              F.max("movie").alias("movie"))
    return per_key.select("title_id", "settled_at",
                          F.when(F.col("movie"), "movie").otherwise("other").alias("outcome"))


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested keys with no settled response and no details: worth requesting again."""
    responses = _responses(spark, tables_dir)
    details = read_table(spark, tables_dir, "movie_details")
    settled = R.is_settled(F.col("status_code"), R.decode_object("body"))
    per_key = responses.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("requested_at").alias("last_attempt_at"),
        F.max_by("status_code", F.struct("requested_at", "request_id")).alias("last_status"),
        F.max(settled).alias("_settled"))
    open_keys = per_key.where(~F.col("_settled")).drop("_settled")
    return new_rows_anti_join(open_keys, details, "title_id", "IMDBID")


RETRY_CANDIDATES_SQL = f"""
SELECT title_id, count(*) AS attempts, max(requested_at) AS last_attempt_at,
       arg_max(status_code, (requested_at, request_id)) AS last_status
FROM api_responses
WHERE title_id NOT IN (SELECT IMDBID FROM movie_details)
GROUP BY title_id
HAVING NOT bool_or(coalesce(status_code = 200 AND {_OBJECT_SQL}, false))"""


def daily_request_usage(spark: SparkSession, tables_dir: str, quota: int = DAILY_QUOTA) -> DataFrame:
    """Requests per UTC day, failures, rate-limit replies and whether the quota was exceeded."""
    responses = _responses(spark, tables_dir)
    status = F.col("status_code")
    per_day = responses.groupBy(utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(status.isNull() | (status != 200)).alias("n_failed"),
        F.count_if(status.isin(401, 429)).alias("n_rate_limited"))
    return per_day.withColumn("over_quota", F.col("n_requests") > quota)


DAILY_REQUEST_USAGE_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS n_failed,
       count(*) FILTER (WHERE status_code IN (401, 429)) AS n_rate_limited,
       count(*) > 1000 AS over_quota
FROM api_responses GROUP BY 1"""

# The value of an apikey parameter: everything after "apikey=" up to the next
# '&', whitespace, quote or the end of the text.
APIKEY_VALUE = r"""(?U)(apikey=)[^&\s'"]*"""


def redact_credentials(text: Column) -> Column:
    """Replace every apikey parameter value with ``***``."""
    return F.regexp_replace(text, APIKEY_VALUE, "$1***")


def credential_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored error texts with every credential value masked."""
    responses = _responses(spark, tables_dir).where(F.col("error").isNotNull())
    return responses.select("request_id", redact_credentials(F.col("error")).alias("error_redacted"))


CREDENTIAL_REDACTION_SQL = r"""
SELECT request_id, regexp_replace(error, '(apikey=)[^&\s''"]*', '\1***', 'g') AS error_redacted
FROM api_responses WHERE error IS NOT NULL"""


# ---------------------------------------------------------------- landing details

def detail_keys(details: DataFrame) -> DataFrame:
    """The keys of a details table as ``title_id``."""
    return details.select(F.col("IMDBID").alias("title_id"))


def not_stored(records: DataFrame, details: DataFrame) -> DataFrame:
    """Records of which the details table holds no exact copy, to finish a landing that stopped halfway."""
    whole = F.to_json(F.struct(*R.DETAIL_COLUMNS)).alias("_record")
    return records.withColumn("_record", whole).join(details.select(whole), "_record", "left_anti").drop("_record")


def first_fitting_per_key(records: DataFrame, landed: DataFrame) -> DataFrame:
    """From decoded movie records, the earliest fitting one per requested key that is not among ``landed(title_id)``.

    Earliest is by ``(requested_at, request_id)``; the choice is a grouped
    minimum over a struct, which combines map-side even for a hot key. Only the
    requested key counts: a service may answer with the record of another key,
    or with one that has none.
    """
    packed = F.struct("requested_at", "request_id", *R.DETAIL_COLUMNS)
    first = records.where(F.col("fits")).groupBy("title_id").agg(F.min(packed).alias("_r"))
    records = first.select("title_id", *[F.col(f"_r.{c}").alias(c) for c in R.DETAIL_COLUMNS])
    return new_rows_anti_join(records, landed, "title_id")


def earliest_fitting_records(responses: DataFrame, details: DataFrame) -> DataFrame:
    """Per key, the earliest movie record that fits the details table, for keys not landed yet."""
    return first_fitting_per_key(RO.movie_records(responses), detail_keys(details)).select(*R.DETAIL_COLUMNS)


def misfits(records: DataFrame) -> DataFrame:
    """Decoded movie records that do not fit the details table, with the offending keys."""
    return records.where(~F.col("fits")).select("request_id", "title_id", "requested_at", "unknown_keys")


def quarantined_records(responses: DataFrame) -> DataFrame:
    """Movie records that do not fit the details table, with the offending keys."""
    return misfits(RO.movie_records(responses))


def details_to_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail records a landing run would append: one per new movie key."""
    responses = _responses(spark, tables_dir)
    details = read_table(spark, tables_dir, "movie_details")
    return earliest_fitting_records(responses, details)


def daily_batches(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded movie records into UTC-day batches, accepted whole or rejected whole.

    Returns ``(accepted rows with batch_day, rejected days with their unknown
    keys)``. Acceptance is one aggregate per day joined back on the day.
    """
    dated = records.withColumn("batch_day", utc_date("requested_at"))
    verdict = dated.groupBy("batch_day").agg(
        F.bool_and("fits").alias("accepted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("unknown_keys")))).alias("unknown_keys"))
    accepted = dated.join(verdict.where(F.col("accepted")).select("batch_day"), "batch_day", "left_semi")
    rejected = verdict.where(~F.col("accepted")).select("batch_day", "unknown_keys")
    return accepted.select(*R.DETAIL_COLUMNS, "batch_day"), rejected


def accepted_daily_batches(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`daily_batches` of the movie records among raw responses."""
    return daily_batches(RO.movie_records(responses))


# ---------------------------------------------------------------- details table reports

def details_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys landed more than once, with how many of their rows differ."""
    details = read_table(spark, tables_dir, "movie_details")
    distinct_rows = details.groupBy(*R.DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("IMDBID").agg(F.sum("_n").alias("n_rows"),
                                                  F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") >= 2).select(
        F.col("IMDBID").alias("imdbid"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"))


DETAILS_DUPLICATES_SQL = f"""
SELECT IMDBID AS imdbid, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct FROM (
  SELECT IMDBID, count(*) AS n FROM movie_details GROUP BY {", ".join(R.DETAIL_COLUMNS)})
GROUP BY IMDBID HAVING sum(n) >= 2"""

_UINT = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def typed_year(year: Column) -> Column:
    head = F.substring(year, 1, 4)
    return F.when(head.rlike(_UINT), head.try_cast("int"))


def typed_rating(rating: Column) -> Column:
    return F.when(rating.rlike(_DECIMAL), rating.try_cast("double"))


def typed_votes(votes: Column) -> Column:
    plain = F.replace(votes, F.lit(","), F.lit(""))
    return F.when(plain.rlike(_UINT), plain.try_cast("bigint"))


def typed_details(details: DataFrame) -> DataFrame:
    """Details with year, runtime, rating, votes and metascore parsed; bad text gives null."""
    runtime = F.regexp_extract("RUNTIME", r"^([0-9]+)", 1)
    return details.select(
        F.col("IMDBID").alias("imdbid"), F.col("TITLE").alias("title"),
        typed_year(F.col("YEAR")).alias("year"),
        F.when(runtime != "", runtime.try_cast("int")).alias("runtime_min"),
        typed_rating(F.col("IMDBRATING")).alias("imdb_rating"),
        typed_votes(F.col("IMDBVOTES")).alias("imdb_votes"),
        F.when(F.col("METASCORE").rlike(_UINT), F.col("METASCORE").try_cast("int")).alias("metascore"))


def movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per landed movie; among repeats the most voted, then best rated, wins."""
    typed = typed_details(read_table(spark, tables_dir, "movie_details"))
    packed = F.struct("imdb_votes", "imdb_rating", "title", "year", "runtime_min", "metascore")
    best = typed.groupBy("imdbid").agg(F.max(packed).alias("_b"))
    return best.select("imdbid", *[F.col(f"_b.{c}").alias(c) for c in
                                   ("title", "year", "runtime_min", "imdb_rating", "imdb_votes",
                                    "metascore")])


MOVIE_RATINGS_SQL = r"""
WITH t AS (
  SELECT IMDBID AS imdbid, TITLE AS title,
         CASE WHEN regexp_full_match(left(YEAR, 4), '[0-9]+') THEN TRY_CAST(left(YEAR, 4) AS INTEGER) END AS year,
         TRY_CAST(nullif(regexp_extract(RUNTIME, '^([0-9]+)', 1), '') AS INTEGER) AS runtime_min,
         CASE WHEN regexp_full_match(IMDBRATING, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(IMDBRATING AS DOUBLE) END AS imdb_rating,
         CASE WHEN regexp_full_match(replace(IMDBVOTES, ',', ''), '[0-9]+') THEN TRY_CAST(replace(IMDBVOTES, ',', '') AS BIGINT) END AS imdb_votes,
         CASE WHEN regexp_full_match(METASCORE, '[0-9]+') THEN TRY_CAST(METASCORE AS INTEGER) END AS metascore
  FROM movie_details)
SELECT imdbid, title, year, runtime_min, imdb_rating, imdb_votes, metascore FROM (
  SELECT *, row_number() OVER (PARTITION BY imdbid ORDER BY imdb_votes DESC NULLS LAST,
         imdb_rating DESC NULLS LAST, title DESC NULLS LAST, year DESC NULLS LAST,
         runtime_min DESC NULLS LAST, metascore DESC NULLS LAST) AS rn FROM t) WHERE rn = 1"""

RATINGS_SCHEMA = "array<map<string,string>>"


def rating_score(value: Column) -> Column:
    """A rating on a 0-100 scale: x/10 gives 10x, x/100 gives x, x% gives x."""
    number = r"([0-9]+(?:\.[0-9]+)?)"
    ten = F.regexp_extract(value, rf"^{number}/10\z", 1)
    hundred = F.regexp_extract(value, rf"^{number}/100\z", 1)
    percent = F.regexp_extract(value, rf"^{number}%\z", 1)
    return (F.when(ten != "", ten.cast("double") * 10)
            .when(hundred != "", hundred.cast("double"))
            .when(percent != "", percent.cast("double")))


def ratings_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed movie's nested ratings as one row per source and value."""
    details = read_table(spark, tables_dir, "movie_details")
    text = F.col("RATINGS")
    is_array = F.ltrim(text, F.lit(" \t\n\r")).startswith("[") & F.rtrim(text, F.lit(" \t\n\r")).endswith("]")
    parsed = F.when(is_array, F.from_json(text, RATINGS_SCHEMA))
    items = details.select(F.col("IMDBID").alias("imdbid"), F.explode(parsed).alias("item"))
    rows = items.where(F.col("item").isNotNull()).select(
        "imdbid", F.try_element_at("item", F.lit("Source")).alias("source"),
        F.try_element_at("item", F.lit("Value")).alias("value"))
    return rows.withColumn("score", rating_score(F.col("value"))).distinct()


def movie_keys(details: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys known to be movies: landed details, or a stored status-200 movie answer."""
    fields = R.decode_object("body")
    answered = responses.where((F.col("status_code") == 200) & R.is_movie(fields)).select("title_id")
    return details.select(F.col("IMDBID").alias("title_id")).unionByName(answered).distinct()


# The body when it is one JSON object, else null; the nested CASE keeps json_type away from invalid JSON.
_OBJECT_BODY_SQL = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END"


def movie_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys known to be movies, each with its earliest stored title."""
    catalogue, details, responses = _tables(spark, tables_dir, "catalogue", "movie_details",
                                            "api_responses")
    movies = catalogue.join(movie_keys(details, responses), "title_id", "left_semi")
    return earliest_row_per_key(movies).select("title_id", "title")




MOVIE_CATALOGUE_SQL = f"""
WITH movies AS (
  SELECT IMDBID AS title_id FROM movie_details
  UNION SELECT title_id FROM api_responses
  WHERE status_code = 200 AND json_extract_string({_OBJECT_BODY_SQL}, '$.Type') = 'movie')
SELECT title_id, title FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY loaded_at, title IS NULL, title) AS rn
  FROM catalogue WHERE title_id IN (SELECT title_id FROM movies)) WHERE rn = 1"""

SETTLED_KEYS_SQL = f"""
SELECT title_id, min(requested_at) AS settled_at,
       CASE WHEN bool_or(coalesce(json_extract_string(body, '$.Type') = 'movie', false))
            THEN 'movie' ELSE 'other' END AS outcome
FROM api_responses WHERE status_code = 200 AND {_OBJECT_BODY_SQL} IS NOT NULL
GROUP BY title_id"""

TYPE_FILTER_SQL = f"""
SELECT request_id, title_id, body FROM api_responses
WHERE json_extract_string({_OBJECT_BODY_SQL}, '$.Type') = 'movie'"""


def rating_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored movie answers disagree on imdbRating or imdbVotes.

    One row per distinct (key, rating text, votes text) among status-200
    movie answers, with how often and when it was answered, for keys answered
    with two or more different pairs: a sign of rating drift between requests.
    Only grouped aggregates are used, so a key requested very often is
    combined map-side rather than sorted in one task.
    """
    decoded = RO.with_fields(_responses(spark, tables_dir))
    fields = F.col("fields")
    movies = decoded.where((F.col("status_code") == 200) & fields.isNotNull() & R.is_movie(fields))
    values = movies.select("title_id", "requested_at",
                           F.try_element_at(fields, F.lit("imdbRating")).alias("imdb_rating"),
                           F.try_element_at(fields, F.lit("imdbVotes")).alias("imdb_votes"))
    variants = values.groupBy("title_id", "imdb_rating", "imdb_votes").agg(
        F.count(F.lit(1)).alias("n_answers"), F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"))
    drifting = variants.groupBy("title_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return variants.join(drifting.select("title_id"), "title_id", "left_semi")


RATING_VARIANTS_SQL = f"""
WITH m AS (
  SELECT title_id, requested_at, json_extract_string(b, '$.imdbRating') AS imdb_rating,
         json_extract_string(b, '$.imdbVotes') AS imdb_votes
  FROM (SELECT *, {_OBJECT_BODY_SQL} AS b FROM api_responses)
  WHERE status_code = 200 AND json_extract_string(b, '$.Type') = 'movie'),
v AS (SELECT title_id, imdb_rating, imdb_votes, count(*) AS n_answers,
             min(requested_at) AS first_seen, max(requested_at) AS last_seen
      FROM m GROUP BY title_id, imdb_rating, imdb_votes)
SELECT * FROM v WHERE title_id IN (SELECT title_id FROM v GROUP BY title_id HAVING count(*) >= 2)"""
