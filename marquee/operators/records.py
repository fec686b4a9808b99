"""Operators over raw lookup responses: decoding, record tables and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import records as R
from marquee.operators.parallelism import spread


def with_fields(responses: DataFrame, body: str = "body", spread_rows: bool = True) -> DataFrame:
    """Add ``fields`` (decoded map or null) and ``uppers`` (its keys upper-cased).

    The body is decoded inside a one-row generator. Filters on the decoded
    map then stay above the generator instead of being pushed down with the
    decoding expression copied into every predicate, so each body is parsed
    once rather than once per condition. ``spread_rows`` spreads a table
    with fewer splits than cores first (see :func:`spread`).
    """
    return with_columns_of(spread(responses) if spread_rows else responses, decoded_columns(body))


def decoded_columns(body: str = "body") -> tuple[Column, Column]:
    """What :func:`with_fields` adds, for jobs that decode many small batches alike."""
    return F.inline(F.array(F.struct(R.decode_object(body).alias("fields")))), R.upper_keys(F.col("fields"))


def with_columns_of(responses: DataFrame, columns: tuple[Column, Column]) -> DataFrame:
    """``responses`` with ``fields`` and ``uppers`` from :func:`decoded_columns`."""
    fields, uppers = columns
    return responses.select("*", fields).withColumn("uppers", uppers)


def json_decode(responses: DataFrame) -> DataFrame:
    """``request_id, malformed, fields`` for every response."""
    fields = R.decode_object("body")
    return spread(responses).select("request_id", fields.isNull().alias("malformed"),
                                    fields.alias("fields"))


def type_filter(responses: DataFrame, wanted: str = "movie") -> DataFrame:
    """Responses whose JSON object body has "Type" exactly ``wanted``; status not checked."""
    fields = R.decode_object("body")
    is_wanted = F.coalesce(F.try_element_at(fields, F.lit("Type")) == F.lit(wanted), F.lit(False))
    return spread(responses).where(is_wanted)


def records_to_table(responses: DataFrame, keep: tuple[str, ...] = ("request_id", "title_id")) -> DataFrame:
    """One wide row per JSON object body: the 25 detail columns and ``extra_keys``.

    When two keys upper-case alike, the first in the body fills the column.
    """
    decoded = with_fields(responses).where(F.col("fields").isNotNull())
    return decoded.select(*keep, *R.detail_values(F.col("fields"), F.col("uppers")),
                          R.extra_keys(F.col("uppers")).alias("extra_keys"))


def upper_column_names(responses: DataFrame) -> DataFrame:
    """One row per top-level key of each JSON object body, with its upper-cased
    column name and whether another key of the same body collides with it.

    The collision test runs over the row's own key array, so no shuffle is needed.
    """
    decoded = with_fields(responses).where(F.col("fields").isNotNull())
    exploded = decoded.select("request_id", "uppers",
                              F.explode(F.map_keys("fields")).alias("key"))
    column_name = F.upper(F.col("key"))
    same = F.size(F.filter(F.col("uppers"), lambda u: u == column_name))
    return exploded.select("request_id", "key", column_name.alias("column_name"),
                           (same > 1).alias("collides"))


def key_case_collisions(responses: DataFrame) -> DataFrame:
    """One row per group of two or more keys of a body that upper-case alike."""
    decoded = with_fields(responses).where(F.col("fields").isNotNull())
    groups = decoded.select("request_id", "title_id", "fields",
                            F.explode(F.array_distinct("uppers")).alias("column_name"))
    members = F.array_sort(F.filter(F.map_keys("fields"),
                                    lambda k: F.upper(k) == F.col("column_name")))
    return (groups.select("request_id", "title_id", "column_name", members.alias("keys"))
            .where(F.size("keys") > 1))


def movie_records(responses: DataFrame) -> DataFrame:
    """Status-200 movie records with their detail values and whether they fit the table.

    Columns: the response's ``request_id, title_id, requested_at``, the 25
    detail columns, ``fits`` and ``unknown_keys`` (extra or colliding keys).
    """
    decoded = with_fields(responses).where(
        (F.col("status_code") == 200) & F.col("fields").isNotNull() & R.is_movie(F.col("fields")))
    uppers = F.col("uppers")
    unknown = F.array_sort(F.array_distinct(F.concat(R.extra_keys(uppers), R.colliding_keys(uppers))))
    return decoded.select("request_id", "title_id", "requested_at",
                          *R.detail_values(F.col("fields"), uppers),
                          R.fits_details(uppers).alias("fits"), unknown.alias("unknown_keys"))


def uncollided_records(responses: DataFrame) -> DataFrame:
    """The detail columns of every JSON object body; a record with colliding keys fails the job that reads it."""
    named = F.transform(F.map_keys("fields"), lambda k: F.struct(k.alias("key"), F.upper(k).alias("column")))
    colliding = F.filter(named, lambda n: F.array_contains(R.colliding_keys(F.col("uppers")), n["column"]))
    error = F.concat(F.lit("keys collide once upper-cased in request "), F.col("request_id").cast("string"), F.lit(": "),
                     F.array_join(F.transform(colliding, lambda n: n["key"]), ", "))
    # The check yields the record itself, so no plan can read a record without it.
    checked = F.when(R.has_collision(F.col("uppers")), F.raise_error(error)).otherwise(F.struct("fields", "uppers"))
    records = with_fields(responses).where(F.col("fields").isNotNull()).select(F.inline(F.array(checked)))
    return records.select(*R.detail_values(F.col("fields"), F.col("uppers")))


def movie_answers(*responses: DataFrame) -> DataFrame:
    """``title_id, answer`` for every status-200 movie record in several tables of responses.

    ``answer`` is a struct that sorts by ``requested_at``, ``request_id`` and the
    table's position among ``responses``; it also holds ``imdb_rating`` and
    ``imdb_votes`` as the service's text.
    """
    parts = []
    for source, table in enumerate(responses):
        fields = F.col("fields")
        movies = with_fields(table).where((F.col("status_code") == 200) & fields.isNotNull() & R.is_movie(fields))
        parts.append(movies.select("title_id", F.struct(
            "requested_at", "request_id", F.lit(source).alias("source"),
            F.try_element_at(fields, F.lit("imdbRating")).alias("imdb_rating"),
            F.try_element_at(fields, F.lit("imdbVotes")).alias("imdb_votes")).alias("answer")))
    return reduce(DataFrame.unionByName, parts)


def upper_case_columns(records: DataFrame) -> DataFrame:
    """Upper-case a batch's top-level column names; colliding names stop the batch.

    Raises before anything is written, naming every group of columns that
    upper-case alike (such as ``Type`` and ``type``).
    """
    groups: dict[str, list[str]] = {}
    for name in records.columns:
        groups.setdefault(name.upper(), []).append(name)
    collisions = {upper: names for upper, names in groups.items() if len(names) > 1}
    if collisions:
        raise ValueError(f"columns collide once upper-cased: {collisions}")
    return records.toDF(*[c.upper() for c in records.columns])
