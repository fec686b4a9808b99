"""Operators over raw alternate-title rows: flag and key validation, first
row per key in file order, and the reasons rows are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import is_original, validated_key

# Input order of raw title rows: file name, then line within the file.
ORDER_COLUMNS = ("src_file", "line_no")


def flag_filter(rows: DataFrame, flag: str = "isOriginalTitle") -> DataFrame:
    """Keep rows flagged as the original title (an integer literal equal to 1)."""
    return rows.where(is_original(flag))


def drop_null_keys(rows: DataFrame, key: str = "titleId") -> DataFrame:
    """Drop rows whose key is null; empty or placeholder text stays."""
    return rows.where(F.col(key).isNotNull())


def valid_key_filter(rows: DataFrame, key: str = "titleId") -> DataFrame:
    """Replace the key by its validated form and drop rows whose key is invalid."""
    return rows.withColumn(key, validated_key(key)).where(F.col(key).isNotNull())


def rename_columns(rows: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, keeping the column order."""
    return rows.withColumnsRenamed(mapping)


def project_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns)


def first_per_key(rows: DataFrame, key: str, order: tuple[str, ...] = ORDER_COLUMNS,
                  payload: tuple[str, ...] = ()) -> DataFrame:
    """The first row in input order for each key; null keys form one group.

    Implemented as a grouped minimum of ``struct(order..., payload...)``: the
    order columns are unique, so the minimum struct is exactly the first row,
    and the aggregate combines map-side, which keeps a hot key from landing
    whole in one task. The first row's payload wins even when it is null.
    """
    packed = F.struct(*[F.col(c) for c in (*order, *payload)])
    firsts = rows.groupBy(key).agg(F.min(packed).alias("_first"))
    return firsts.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *payload)])


def original_valid_rows(akas: DataFrame, key_out: str = "title_id") -> DataFrame:
    """Rows flagged original whose key validates, with the validated key in ``key_out``."""
    return (akas.where(is_original("isOriginalTitle"))
            .withColumn(key_out, validated_key("titleId"))
            .where(F.col(key_out).isNotNull()))


def catalogue_candidates(akas: DataFrame) -> DataFrame:
    """``(title_id, title, src_file, line_no)``: per validated original key, its first row.

    Flags and keys are validated before deduplication, so a malformed copy of a
    key can never shadow its valid row.
    """
    valid = original_valid_rows(akas).select("title_id", "title", "src_file", "line_no")
    return first_per_key(valid, "title_id", payload=("title",)).select(
        "title_id", "title", "src_file", "line_no")


def reject_reason(flag: Column, key: Column, validated: Column) -> Column:
    """Why a raw row cannot enter the catalogue, before deduplication; null if it can."""
    return (F.when(~is_original(flag), F.lit("not_original"))
            .when(key.isNull(), F.lit("null_key"))
            .when(validated.isNull(), F.lit("invalid_key")))


def rejected_rows(akas: DataFrame) -> DataFrame:
    """Every raw row that catalogue ingest does not keep, with the first reason that applies.

    The kept row of a key is identified by its unique ``(src_file, line_no)``,
    so marking duplicates is a join on that pair, which no hot key can skew.
    """
    tagged = akas.select(
        "src_file", "line_no", "titleId", "title", "isOriginalTitle",
        validated_key("titleId").alias("_key"),
        reject_reason(F.col("isOriginalTitle"), F.col("titleId"),
                      validated_key("titleId")).alias("reason"))
    early = tagged.where(F.col("reason").isNotNull())
    candidates = tagged.where(F.col("reason").isNull())
    kept = first_per_key(candidates.select("_key", "src_file", "line_no"), "_key").select(
        "src_file", "line_no", F.lit(True).alias("_kept"))
    duplicates = (candidates.join(kept, ["src_file", "line_no"], "left")
                  .where(F.col("_kept").isNull())
                  .withColumn("reason", F.lit("duplicate")))
    columns = ["src_file", "line_no", "titleId", "title", "isOriginalTitle", "reason"]
    return early.select(*columns).unionByName(duplicates.select(*columns))
