"""Stored tables with their declared schemas, and caller-supplied SQL scans.

Tables are read with an explicit schema so that a job never depends on type
inference, and so that an empty table still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from marquee.functions.records import DETAIL_COLUMNS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TITLE_AKAS = _schema(
    ("titleId", StringType()), ("ordering", StringType()), ("title", StringType()),
    ("region", StringType()), ("language", StringType()), ("types", StringType()),
    ("attributes", StringType()), ("isOriginalTitle", StringType()),
    ("src_file", StringType()), ("line_no", LongType()), ("landed_at", TimestampType()))

CATALOGUE = _schema(("title_id", StringType()), ("title", StringType()),
                    ("loaded_at", TimestampType()))

MOVIE_DETAILS = _schema(*[(c, StringType()) for c in DETAIL_COLUMNS])

API_RESPONSES = _schema(
    ("request_id", LongType()), ("title_id", StringType()), ("request_url", StringType()),
    ("requested_at", TimestampType()), ("status_code", IntegerType()),
    ("body", StringType()), ("error", StringType()))

LISTING_PAGES = _schema(
    ("page_id", LongType()), ("cinema_id", IntegerType()), ("url", StringType()),
    ("fetched_at", TimestampType()), ("status_code", IntegerType()), ("html", StringType()))

CINEMAS = _schema(("cinema_id", IntegerType()), ("chain", StringType()), ("name", StringType()),
                  ("city", StringType()), ("listing_url", StringType()))

SCHEMAS: dict[str, StructType] = {
    "title_akas": TITLE_AKAS,
    "catalogue": CATALOGUE,
    "movie_details": MOVIE_DETAILS,
    "api_responses": API_RESPONSES,
    "refresh_responses": API_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "cinemas": CINEMAS,
}

# Schemas of tables the jobs write.
LISTINGS = _schema(("page_id", LongType()), ("cinema_id", IntegerType()),
                   ("cinema_name", StringType()), ("scrape_at", TimestampType()),
                   ("pos", IntegerType()), ("title", StringType()))
REJECTS = _schema(("src_file", StringType()), ("line_no", LongType()), ("titleId", StringType()),
                  ("title", StringType()), ("isOriginalTitle", StringType()),
                  ("reason", StringType()))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def query_scan(spark: SparkSession, query: str, views: dict[str, DataFrame],
               column: str) -> DataFrame:
    """Run caller-supplied SQL over the given views; name its one column by position."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query)
    if len(result.columns) != 1:
        raise ValueError(f"query must return one column, got {result.columns}")
    return result.toDF(column)
