"""Landed title files: gzip-compressed, tab-separated, with a header line.

Columns bind by header name, every column is read as text (no inference),
quoting is off so a leading double quote stays part of the title, and the
null token and empty fields become null. Each row also gets its file name and
its 1-based data line within the file, which is the input order that
"first row per key" relies on.

Files of one folder may order their columns differently. A first line that
lacks a column is an error, and so is a line with the wrong number of fields:
a damaged file should be fixed and landed again, not ingested in part. Empty
lines and lines of blanks are skipped, but a line of empty fields is a row.

Line numbers are computed without shuffling the rows: each scan split
(``_metadata.file_block_start``) is numbered by a running id, the per-split
row counts are summed per file into offsets (one small row per split, stored
once in the shared checkpoint folder with the file's column names), and the
offsets are joined back. Gzip files are never split, so for them every file
is one split; plain files that are split get the same result. Reading thus
makes one counting pass over the files when it is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns of a title file, in the order the files usually carry them.
TITLE_FILE_COLUMNS = ["titleId", "ordering", "title", "region", "language", "types",
                      "attributes", "isOriginalTitle"]
NULL_TOKEN = "\\N"


# Offsets are broadcast up to this many scan splits (a few hundred bytes each);
# beyond it the planner joins them with a shuffle instead.
MAX_BROADCAST_SPLITS = 300_000


def read_title_files(spark: SparkSession, paths: str | list[str],
                     columns: list[str] = TITLE_FILE_COLUMNS,
                     null_token: str = NULL_TOKEN) -> DataFrame:
    """Rows of the files: the named columns as strings, ``src_file`` and ``line_no``."""
    lines = spark.read.option("lineSep", "\n").text(paths).where(F.col("value").rlike(r"[^\x00-\x20]|\t")).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    splits = scan_splits(lines, columns)
    fields = F.split("value", "\t", -1)
    whole = F.when(F.size(fields) == F.size("_names"), fields).otherwise(F.raise_error(F.concat(
        F.lit("wrong number of fields in "), "src_file", F.lit(", line "), F.col("line_no").cast("string"))))
    rows = (lines.join(splits, ["_file", "_block"])
            .withColumn("line_no", F.col("_offset") + F.col("_row") - F.col("_first"))
            .where("line_no > 0").withColumn("_fields", whole))

    def field(name: str):
        value = F.element_at("_fields", F.array_position("_names", F.lit(name)).cast("int"))
        return F.when((value != "") & (value != null_token), value).alias(name)

    return rows.select(*map(field, columns), "src_file", "line_no")


def scan_splits(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per scan split: its first row id, the lines of its file before it, and the file's column names.

    Stored once in the session's shared checkpoint folder, which also gives
    the exact size that decides about a broadcast.
    """
    names = F.split("value", "\t", -1)
    is_header = F.col("value").contains(columns[0]) & (F.size(F.array_except(F.array(*map(F.lit, columns)), names)) == 0)
    counted = lines.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"),
        F.array_min(F.collect_list(F.when(is_header, F.struct("_row", "value")))).alias("_header"))
    in_file = Window.partitionBy("_file").orderBy("_block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    header = F.when(F.col("_header._row") == F.col("_first"), F.col("_header.value"))
    splits = counted.select("_file", "_block", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                            F.split(F.first(header).over(in_file), "\t", -1).alias("_names")).checkpoint(eager=True)
    damaged = splits.where(F.col("_names").isNull()).select("_file").first()
    if damaged:
        raise ValueError(f"the first line of {damaged[0]} lacks some of the columns {columns}")
    return F.broadcast(splits) if splits.count() <= MAX_BROADCAST_SPLITS else splits
