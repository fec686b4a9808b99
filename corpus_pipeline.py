"""Prepare a training corpus: from raw documents to balanced, deduplicated, clean shards.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame with the columns of
``docs``; the last one adds ``shard``. Stages are stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontamination import without_leaks
from marquee.llm.language import with_known_language
from marquee.llm.mixing import mixed_rows
from marquee.llm.near_duplicates import without_near_duplicates
from marquee.llm.sharding import with_shards
from marquee.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or in no language the labelled ones are written in."""
    return with_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity of 0.8 or more)."""
    return without_near_duplicates(docs, k=5, percent=80)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source as often as its weight asks; a document appears up to twice."""
    return mixed_rows(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Number 16 contiguous shards of nearly equal bytes."""
    return with_shards(docs, 16)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated),
    ("mixing", weighted_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
