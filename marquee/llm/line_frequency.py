"""Quality rules: drop lines that many documents of a host share, reject documents left with little.

Everything here is built from Spark's own functions; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import WORD_PATTERN

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SMALL_HOST_DOCUMENTS = 3
SEVERAL_WORDS = r"[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]"


def _without(text: Column | str, characters: str) -> Column:
    return F.translate(text, characters, "")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, n: total + n)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of ``text`` to ``docs`` (null text: all 0).

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text: windows are hashed and sorted, equal neighbours are
    repeats, and each repeated window adds the words up to the next one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)),
        "lines": F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, WHITE)) > 0),
        "word_chars": F.length(_without(text, WHITE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long")})
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(F.size("words") >= 3, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
                F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("window"),
                i.alias("at")))))}).drop("words")
    repeated = F.filter("windows", lambda w, i: w["window"].eqNullSafe(F.get("windows", i - 1)["window"])
                        | w["window"].eqNullSafe(F.get("windows", i + 1)["window"]))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("windows")
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3))))
    return rows.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0))).drop("repeated")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def judge_lines(docs: DataFrame, host: str = "source", min_documents: int = 20, min_share: float = 0.02,
                max_removed: float = 0.7, many_documents: int = 1000) -> DataFrame:
    """Judge every row of ``docs(doc_id, text, <host>)`` by base rules and by its common lines.

    A line (lower-cased, white space joined) is common if more than ``min_share``
    of a host's different texts hold it and at least ``min_documents``. For a host
    with few texts half of them are enough, but no fewer than three. A line of more
    than two words is also common if ``many_documents`` texts hold it, however large
    the host is; headings such as "Introduction" reach any count in a host that
    grows. Copies of one text count once, so copying a document does not condemn it. A document is rejected if common lines hold more than
    ``max_removed`` of its characters, if it has under 50 words, or if over half
    of its words lie in repeated three-word windows.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, common_chars, common_lines, host,
    text_hash`` for each row, repeated rows included; ``common_lines`` has the
    hashes of the lines to remove. Rows without a host form one host. A null or
    blank text fails.
    """
    counted = text_statistics(docs.select("doc_id", F.col(host).alias("host"), "text"))
    plain = F.transform("lines", lambda line: F.struct(
        _line_hash(line).alias("line"), F.length(_without(line, WHITE)).alias("chars"), line.rlike(SEVERAL_WORDS).alias("several")))
    rows = stored(counted.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", F.xxhash64("text").alias("text_hash"), "n_words",
        "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", plain.alias("lines")), "lines")

    texts = rows.groupBy("host", "text_hash").agg(F.first(F.array_distinct(F.transform(
        "lines", lambda line: F.struct(line["line"], line["several"])))).alias("lines"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    enough = F.least(F.lit(min_documents), F.greatest(F.lit(SMALL_HOST_DOCUMENTS), F.ceil(F.col("texts") / 2)))
    frequent = (F.col("several") & (F.col("n") >= many_documents)) | ((F.col("n") >= enough) & (F.col("n") > min_share * F.col("texts")))
    common = (texts.select("host", F.inline("lines")).groupBy("host", "line", "several").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min(min_documents, many_documents, SMALL_HOST_DOCUMENTS)).withColumnRenamed("host", "of")
              .join(hosts, F.col("of").eqNullSafe(F.col("host"))).where(frequent)
              .select("of", F.col("line").alias("common")))
    removed = (rows.select("row", "host", F.inline("lines")).drop("several")
               .join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
               .groupBy("row").agg(F.sum("chars").alias("common_chars"), F.collect_set("line").alias("common_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.join(removed, "row", "left").withColumn("common_chars", F.coalesce("common_chars", F.lit(0))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("common_chars") <= max_removed * F.col("word_chars"))).alias("kept"), "common_chars",
        F.coalesce("common_lines", F.array().cast("array<long>")).alias("common_lines"), "host", "text_hash")


def without_common_lines(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``judge_lines`` keeps, with all their columns and without common lines in ``text``."""
    lines = judge_lines(docs, host, **limits).where("kept").select(
        F.struct("doc_id", "host", "text_hash").alias("_row"), "common_lines").dropDuplicates(["_row"])
    rows = docs.select(F.struct("*").alias("_all"), F.struct(
        "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash")).alias("_row"))
    text = F.array_join(F.filter(F.split("_all.text", "\n"), lambda line: ~F.array_contains("common_lines", _line_hash(line))), "\n")
    return rows.join(lines, "_row").select(*(text.alias(c) if c == "text" else F.col(f"_all.`{c}`") for c in docs.columns))


def document_quality(spark, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_lines(spark.read.parquet(f"{tables}/documents.parquet")).drop("common_lines", "host", "text_hash")
