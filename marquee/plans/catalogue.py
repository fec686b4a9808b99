"""Catalogue jobs: the ingest rules over raw title rows, their intermediate
steps, quality reports on the raw rows, and reports on the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.keys import is_original, validated_key
from marquee.functions.text import strip_unicode
from marquee.functions.times import MICROS_PER_HOUR, utc_date, utc_midnight_micros
from marquee.operators import titles as T
from marquee.operators.sets import new_rows_anti_join
from marquee.sources.tables import read_table

AKAS_COLUMNS = ["titleId", "ordering", "title", "region", "language", "types", "attributes",
                "isOriginalTitle", "src_file", "line_no", "landed_at"]

# Shared SQL fragments: the flag rule, the key rule and the first valid original row per key.
_VALID_SQL = r"""
  valid AS (
    SELECT *, regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k
    FROM title_akas WHERE regexp_full_match(isOriginalTitle, ' *\+?0*1 *')),
  kept AS (
    SELECT k AS title_id, title, src_file, line_no FROM (
      SELECT *, row_number() OVER (PARTITION BY k ORDER BY src_file, line_no) AS rn
      FROM valid WHERE k <> '') WHERE rn = 1)"""


def _akas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_akas")


def flag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows flagged as original titles; junk flags never raise."""
    return T.flag_filter(_akas(spark, tables_dir))


FLAG_FILTER_SQL = r"SELECT * FROM title_akas WHERE regexp_full_match(isOriginalTitle, ' *\+?0*1 *')"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the key and title of every raw title row."""
    return T.project_columns(_akas(spark, tables_dir), ["titleId", "title"])


PROJECT_COLUMNS_SQL = "SELECT titleId, title FROM title_akas"


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows with a key; null titles stay."""
    return T.drop_null_keys(_akas(spark, tables_dir))


DROP_NULL_KEYS_SQL = "SELECT * FROM title_akas WHERE titleId IS NOT NULL"


def valid_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows with their key replaced by its validated form; invalid keys dropped."""
    return T.valid_key_filter(_akas(spark, tables_dir))


VALID_KEY_FILTER_SQL = r"""
SELECT k AS titleId, ordering, title, region, language, types, attributes, isOriginalTitle,
       src_file, line_no, landed_at FROM (
  SELECT *, regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k FROM title_akas)
WHERE k <> ''"""


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows with the key column named as in the catalogue."""
    return T.rename_columns(_akas(spark, tables_dir), {"titleId": "title_id"})


RENAME_COLUMNS_SQL = "SELECT * RENAME (titleId AS title_id) FROM title_akas"


def new_rows_anti_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows whose key the catalogue does not hold (exact comparison).

    A tenth of the raw rows can share one key, so the catalogue's keys are hashed
    and the rows stream past them: a sort would gather all rows of a key in one task's memory.
    """
    left = T.rename_columns(_akas(spark, tables_dir), {"titleId": "title_id"})
    catalogue = read_table(spark, tables_dir, "catalogue").hint("shuffle_hash")
    return new_rows_anti_join(left, catalogue, "title_id").select(
        "title_id", "title", "src_file", "line_no")


NEW_ROWS_ANTI_JOIN_SQL = """
SELECT a.titleId AS title_id, a.title, a.src_file, a.line_no FROM title_akas a
WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.title_id = a.titleId)"""


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw row in file order for each stored key (no validation)."""
    akas = _akas(spark, tables_dir)
    return T.first_per_key(akas, "titleId", payload=("title", "isOriginalTitle")).select(
        "titleId", "title", "isOriginalTitle", "src_file", "line_no")


DEDUP_KEEP_FIRST_SQL = """
SELECT titleId, title, isOriginalTitle, src_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY titleId ORDER BY src_file, line_no) AS rn
  FROM title_akas) WHERE rn = 1"""


def regex_match_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw key with its validated form, or null when it does not validate."""
    keys = _akas(spark, tables_dir).select("titleId").distinct()
    return keys.select("titleId", validated_key("titleId").alias("validated"))


REGEX_MATCH_OR_NULL_SQL = r"""
SELECT titleId, nullif(regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1), '') AS validated
FROM (SELECT DISTINCT titleId FROM title_akas)"""


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw title with Unicode whitespace stripped from both ends."""
    akas = _akas(spark, tables_dir)
    return akas.select("src_file", "line_no", "title", strip_unicode("title").alias("stripped"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw title rows in file order, ranked."""
    first = _akas(spark, tables_dir).orderBy(*T.ORDER_COLUMNS).limit(5)
    rank = F.row_number().over(Window.orderBy(*T.ORDER_COLUMNS)).cast("int")
    return first.select(*AKAS_COLUMNS, rank.alias("rank"))


PREVIEW_ROWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS rank
FROM (SELECT * FROM title_akas ORDER BY src_file, line_no LIMIT 5)"""


def catalogue_rows_to_add(akas: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(title_id, title)`` of validated original keys the catalogue does not hold yet."""
    candidates = T.catalogue_candidates(akas)
    return new_rows_anti_join(candidates, catalogue, "title_id").select("title_id", "title")


CATALOGUE_INGEST_SQL = "WITH" + _VALID_SQL + """
SELECT title_id, title FROM kept
WHERE title_id NOT IN (SELECT title_id FROM catalogue WHERE title_id IS NOT NULL)"""


def titles_without_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid original titles of the landed files whose key has no landed details."""
    candidates = T.catalogue_candidates(_akas(spark, tables_dir))
    details = read_table(spark, tables_dir, "movie_details")
    return new_rows_anti_join(candidates, details, "title_id", "IMDBID").select("title_id", "title")


TITLES_WITHOUT_DETAILS_SQL = "WITH" + _VALID_SQL + """
SELECT title_id, title FROM kept
WHERE NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.IMDBID = kept.title_id)"""


def catalogue_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue the landed files define on their own: per valid original key, its first row."""
    return T.catalogue_candidates(_akas(spark, tables_dir)).select("title_id", "title", "src_file")


CATALOGUE_REBUILD_SQL = "WITH" + _VALID_SQL + "\nSELECT title_id, title, src_file FROM kept"


def stage_count_rows(akas: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(stage, n_rows)`` for raw, original, valid, unique and new rows of an ingest.

    One scan of the raw rows, grouped by validated key with map-side partial
    counts; one lookup of those keys in the catalogue; one final aggregate.
    """
    flagged = is_original("isOriginalTitle")
    key = validated_key("titleId")
    tagged = akas.select(F.when(flagged, key).alias("key"), flagged.alias("orig"))
    per_key = tagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if("orig").alias("original"),
        F.count_if(F.col("orig") & F.col("key").isNotNull()).alias("valid"))
    stored = catalogue.select(F.col("title_id").alias("key")).distinct().withColumn("stored", F.lit(True))
    marked = per_key.join(stored, "key", "left")
    is_unique = F.col("key").isNotNull() & (F.col("valid") > 0)
    totals = marked.agg(F.sum("raw").alias("raw"), F.sum("original").alias("original"),
                        F.sum("valid").alias("valid"), F.count_if(is_unique).alias("unique"),
                        F.count_if(is_unique & F.col("stored").isNull()).alias("new"))
    stages = ("raw", "original", "valid", "unique", "new")
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n_rows"))
        for name in stages])).alias("s")).select("s.*")


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each ingest stage: raw, original, valid, unique and new."""
    return stage_count_rows(_akas(spark, tables_dir), read_table(spark, tables_dir, "catalogue"))


STAGE_COUNTS_SQL = "WITH" + _VALID_SQL + """,
  keys AS (SELECT DISTINCT k FROM valid WHERE k <> '')
SELECT 'raw' AS stage, count(*) AS n_rows FROM title_akas
UNION ALL SELECT 'original', count(*) FROM valid
UNION ALL SELECT 'valid', count(*) FROM valid WHERE k <> ''
UNION ALL SELECT 'unique', count(*) FROM keys
UNION ALL SELECT 'new', count(*) FROM keys WHERE k NOT IN (SELECT title_id FROM catalogue)"""


def akas_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title rows that ingest drops, each with the first reason that applies."""
    return T.rejected_rows(_akas(spark, tables_dir))


AKAS_REJECTS_SQL = r"""
WITH t AS (
  SELECT src_file, line_no, titleId, title, isOriginalTitle,
         regexp_full_match(isOriginalTitle, ' *\+?0*1 *') AS orig,
         regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k
  FROM title_akas),
r AS (
  SELECT *, CASE WHEN orig IS NOT TRUE THEN 'not_original'
                 WHEN titleId IS NULL THEN 'null_key'
                 WHEN k = '' THEN 'invalid_key' END AS early FROM t),
d AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY src_file, line_no) AS rn
  FROM r WHERE early IS NULL)
SELECT src_file, line_no, titleId, title, isOriginalTitle, early AS reason FROM r WHERE early IS NOT NULL
UNION ALL
SELECT src_file, line_no, titleId, title, isOriginalTitle, 'duplicate' FROM d WHERE rn > 1"""


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped raw rows counted per landed file and reason."""
    rejects = T.rejected_rows(_akas(spark, tables_dir))
    return rejects.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


REJECT_REASON_COUNTS_SQL = ("SELECT src_file, reason, count(*) AS n_rows FROM ("
                            + AKAS_REJECTS_SQL + ") GROUP BY src_file, reason")


def original_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated keys whose original rows carry two or more distinct titles.

    Rows are first reduced to distinct ``(key, title)`` pairs with their
    earliest position (a map-side combined aggregate), so a key's group holds
    one row per distinct title, never one per raw row.
    """
    valid = T.original_valid_rows(_akas(spark, tables_dir))
    pairs = valid.groupBy("title_id", "title").agg(
        F.min(F.struct("src_file", "line_no")).alias("first_pos"))
    per_key = pairs.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.min_by("title", "first_pos").alias("first_title"),
        F.array_sort(F.collect_list("title")).alias("titles"))
    return per_key.where(F.col("n_titles") >= 2)


ORIGINAL_TITLE_CONFLICTS_SQL = r"""
WITH valid AS (
  SELECT *, regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k
  FROM title_akas WHERE regexp_full_match(isOriginalTitle, ' *\+?0*1 *')),
v AS (SELECT * FROM valid WHERE k <> '')
SELECT k AS title_id, count(DISTINCT coalesce(title, chr(0) || 'null')) AS n_titles,
       first(title ORDER BY src_file, line_no) AS first_title,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles
FROM v GROUP BY k
HAVING count(DISTINCT coalesce(title, chr(0) || 'null')) >= 2"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed title files that arrived more than two days after their file date."""
    akas = _akas(spark, tables_dir)
    files = akas.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"),
                                         F.count(F.lit(1)).alias("n_rows"))
    digits = F.regexp_extract("src_file", r"([0-9]{8})", 1)
    file_date = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    dated = files.withColumn("file_date", file_date).where(F.col("file_date").isNotNull())
    delay = F.unix_micros("landed_at") - utc_midnight_micros(F.col("file_date"))
    return (dated.where(delay > F.lit(2 * 24 * MICROS_PER_HOUR))
            .select("src_file", "file_date", "landed_at",
                    F.floor(delay / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("delay_hours"),
                    "n_rows"))


LATE_FILES_SQL = """
WITH f AS (
  SELECT src_file, min(landed_at) AS landed_at, count(*) AS n_rows,
         try_strptime(nullif(regexp_extract(src_file, '([0-9]{8})', 1), ''), '%Y%m%d')::DATE AS file_date
  FROM title_akas GROUP BY src_file)
SELECT src_file, file_date, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(file_date::TIMESTAMP)) / 3600000000) AS BIGINT) AS delay_hours,
       n_rows
FROM f WHERE file_date IS NOT NULL
  AND epoch_us(landed_at) - epoch_us(file_date::TIMESTAMP) > 172800000000"""


# ---------------------------------------------------------------- stored catalogue

def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalogue")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored catalogue with its declared schema; duplicate rows kept."""
    return _catalogue(spark, tables_dir)


TABLE_SCAN_SQL = "SELECT title_id, title, loaded_at FROM catalogue"


def catalogue_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten stored catalogue rows by load time, key and title."""
    return (_catalogue(spark, tables_dir)
            .orderBy("loaded_at", "title_id", F.col("title").asc_nulls_first()).limit(10))


CATALOGUE_PREVIEW_SQL = """
SELECT title_id, title, loaded_at FROM catalogue
ORDER BY loaded_at, title_id, title NULLS FIRST LIMIT 10"""


def earliest_row_per_key(catalogue: DataFrame) -> DataFrame:
    """Per stored key, the row loaded first; ties prefer a non-null title, then the smallest."""
    packed = F.struct("loaded_at", F.col("title").isNull().alias("_no_title"), "title")
    first = catalogue.groupBy("title_id").agg(F.min(packed).alias("_r"))
    return first.select("title_id", F.col("_r.title").alias("title"),
                        F.col("_r.loaded_at").alias("loaded_at"))


CATALOGUE_REPAIR_SQL = """
SELECT title_id, title, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id
                               ORDER BY loaded_at, title IS NULL, title) AS rn
  FROM catalogue) WHERE rn = 1"""


def catalogue_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once, with their title count and load span."""
    catalogue = _catalogue(spark, tables_dir)
    per_key = catalogue.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("title").alias("n_titles"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return per_key.where(F.col("n_rows") >= 2)


CATALOGUE_DUPLICATES_SQL = """
SELECT title_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM catalogue GROUP BY title_id HAVING count(*) >= 2"""


def catalogue_titles(catalogue: DataFrame) -> DataFrame:
    """Distinct ``(title_id, title)`` pairs with non-null titles, titles stripped."""
    return (catalogue.where(F.col("title").isNotNull())
            .select("title_id", strip_unicode("title").alias("title")).distinct())


def ambiguous_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped catalogue titles carried by two or more keys, with those keys."""
    pairs = catalogue_titles(_catalogue(spark, tables_dir))
    per_title = pairs.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("title_id")).alias("title_ids"))
    return per_title.where(F.col("n_keys") >= 2)


def is_empty(spark: SparkSession, tables_dir: str,
             tables: tuple[str, ...] = ("title_akas", "catalogue", "movie_details", "api_responses",
                                        "listing_pages")) -> DataFrame:
    """Whether each input table has rows; each test reads at most one row."""
    parts = [read_table(spark, tables_dir, name).limit(1).agg(
        F.lit(name).alias("table_name"), (F.count(F.lit(1)) == 0).alias("empty")) for name in tables]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


IS_EMPTY_SQL = """
SELECT 'title_akas' AS table_name, NOT EXISTS (SELECT 1 FROM title_akas) AS empty
UNION ALL SELECT 'catalogue', NOT EXISTS (SELECT 1 FROM catalogue)
UNION ALL SELECT 'movie_details', NOT EXISTS (SELECT 1 FROM movie_details)
UNION ALL SELECT 'api_responses', NOT EXISTS (SELECT 1 FROM api_responses)
UNION ALL SELECT 'listing_pages', NOT EXISTS (SELECT 1 FROM listing_pages)"""


def catalogue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys appended per UTC day, with the running total of keys.

    A key counts on the day of its first stored row; ``n_rows`` counts every
    row loaded that day, repeats included. The running total is a window over
    days, one row per calendar day.
    """
    catalogue = _catalogue(spark, tables_dir)
    rows = catalogue.groupBy(utc_date("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    firsts = catalogue.groupBy("title_id").agg(F.min("loaded_at").alias("first"))
    new = firsts.groupBy(utc_date("first").alias("day")).agg(F.count(F.lit(1)).alias("n_new_keys"))
    days = rows.join(new, "day", "full").select(
        "day", F.coalesce("n_new_keys", F.lit(0)).alias("n_new_keys"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("total_keys", F.sum("n_new_keys").over(running).cast("bigint"))


CATALOGUE_GROWTH_SQL = """
WITH rows AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS n_rows FROM catalogue GROUP BY 1),
new AS (SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*) AS n_new_keys
        FROM (SELECT title_id, min(loaded_at) AS first FROM catalogue GROUP BY title_id) GROUP BY 1),
days AS (SELECT coalesce(r.day, n.day) AS day, coalesce(n.n_new_keys, 0) AS n_new_keys,
                coalesce(r.n_rows, 0) AS n_rows FROM rows r FULL JOIN new n ON r.day = n.day)
SELECT day, n_new_keys, n_rows,
       CAST(sum(n_new_keys) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_keys
FROM days"""


def title_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validated title key, how many raw rows, distinct titles, regions and languages it has.

    Keys with few alternate titles or many conflicting ones stand out; all
    raw rows count, original or not. Rows are dealt out by key and file before
    anything is grouped: a well compressed file holds millions of rows in one
    scan task, whose groups would all be in memory at once, and a key with a
    tenth of all rows is in many files.
    """
    akas = _akas(spark, tables_dir).select(
        validated_key("titleId").alias("title_id"), "title", "region", "language",
        is_original("isOriginalTitle").alias("original"), "src_file").where(F.col("title_id").isNotNull())
    dealt = akas.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "title_id", "src_file")
    return dealt.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("title").alias("n_titles"),
        F.count_distinct("region").alias("n_regions"), F.count_distinct("language").alias("n_languages"),
        F.bool_or("original").alias("has_original"))


TITLE_COVERAGE_SQL = r"""
SELECT k AS title_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles,
       count(DISTINCT region) AS n_regions, count(DISTINCT language) AS n_languages,
       bool_or(coalesce(regexp_full_match(isOriginalTitle, ' *\+?0*1 *'), false)) AS has_original
FROM (SELECT *, regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k FROM title_akas)
WHERE k <> '' GROUP BY k"""


def ingest_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose catalogue title depends on the order files are ingested in.

    For each validated original key, the first row in file order (``src_file,
    line_no``: a rebuild from all files) is compared with the first row in
    landing order (``landed_at, src_file, line_no``: incremental ingest as
    files arrive). Keys where the two differ in title or source file are
    listed; late-landing files are the usual cause. Both firsts come from one
    grouped aggregate over one scan.
    """
    valid = T.original_valid_rows(_akas(spark, tables_dir))
    firsts = valid.groupBy("title_id").agg(
        F.min(F.struct("src_file", "line_no", "title")).alias("_f"),
        F.min(F.struct("landed_at", "src_file", "line_no", "title")).alias("_l"))
    out = firsts.select(
        "title_id",
        F.col("_f.title").alias("file_order_title"), F.col("_f.src_file").alias("file_order_src"),
        F.col("_l.title").alias("landing_order_title"), F.col("_l.src_file").alias("landing_order_src"))
    return out.where(~F.col("file_order_title").eqNullSafe(F.col("landing_order_title"))
                     | (F.col("file_order_src") != F.col("landing_order_src")))


INGEST_ORDER_CONFLICTS_SQL = r"""
WITH valid AS (
  SELECT *, regexp_extract(titleId, '^([A-Za-z]{2}\p{Nd}{7,8})\n?$', 1) AS k
  FROM title_akas WHERE regexp_full_match(isOriginalTitle, ' *\+?0*1 *')),
f AS (SELECT k, title, src_file FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY src_file, line_no) AS rn
        FROM valid WHERE k <> '') WHERE rn = 1),
l AS (SELECT k, title, src_file FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at, src_file, line_no) AS rn
        FROM valid WHERE k <> '') WHERE rn = 1)
SELECT f.k AS title_id, f.title AS file_order_title, f.src_file AS file_order_src,
       l.title AS landing_order_title, l.src_file AS landing_order_src
FROM f JOIN l USING (k)
WHERE f.title IS DISTINCT FROM l.title OR f.src_file <> l.src_file"""
