"""Find known licences by the digest of their canonical text.

A text is made canonical by dropping its title, copyright lines, list markers, case and
punctuation and by settling equivalent spellings. Its digest is then looked up with a hash join. Whole
documents and single lines are both looked up, so a licence file and a one-line
notice inside an article are found alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.license_texts import EQUIVALENTS, KNOWN_TEXTS

#: Lines that name an owner; not those of a licence's terms that happen to start with the same word.
COPYRIGHT_LINES = (
    r"(?im)^[ \t#*/;>-]*+(copyright|\(c\)|©|all rights reserved)(?! (?:notice|holder|owner|licen[cs]e|law|interest|treaty|disclaimer"
    r"|permission|statement|doctrine|you must|(?-i:and|or|the|on|are|if|resulting|including)\b)).*$")


#: A title above the terms, such as "BSD 3-Clause License", "The MIT License (MIT)" or "ISC License:".
TITLE = (r"(?i)\A[\s#*/;=-]*(?:the )?(?:\(?(?:new|modified|revised|simplified|free|zero-clause|0bsd|bsd|mit|isc|expat|x11|[0-4][- ]clause)\)?"
         r"[ \t\"-]+)+licen[cs]e[ \t]*(?:\([^()\n]{1,40}\))?[ \t:=*-]*(?:\r?\n|\r)")
#: Numbers, letters and bullets at the start of a list's items.
LIST_MARKERS = r"(?m)^([ \t#*/;>]*)(?:\(?(?:[0-9]{1,2}|[a-z])[.)]|[-*+•·o])(?=[ \t])"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them, without copyright lines, title and list markers."""
    words = F.regexp_replace(F.regexp_replace(text, TITLE, ""), COPYRIGHT_LINES, " ")
    words = F.regexp_replace(words, LIST_MARKERS, "$1 ")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, settled in EQUIVALENTS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {settled} "))
    return F.trim(words)


def scan_licenses(docs: DataFrame, known: Sequence[tuple[str, bool, str]] = KNOWN_TEXTS) -> DataFrame:
    """``doc_id, license, permissive, whole, n_lines`` for each licence that a document of ``docs(doc_id, text)`` states.

    ``whole`` tells that the entire text is the licence; ``n_lines`` counts the
    lines that are one by themselves. Documents without a known licence, with a
    null or blank text among them, give no row. Repeated rows are counted
    together, and so are rows without ``doc_id``.
    """
    spark = docs.sparkSession
    digests = spark.createDataFrame(list(known), "license string, permissive boolean, text string").select(
        "license", "permissive", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()
    parts = docs.select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("at", "part"))
    found = (parts.where(F.length("part") > 0).select("doc_id", "at", F.sha2(canonical(F.col("part")), 256).alias("digest"))
             .join(F.broadcast(digests), "digest"))  # one row for each text in `known`
    return found.groupBy("doc_id", "license", "permissive").agg(
        F.max(F.col("at") == 0).alias("whole"), F.count_if(F.col("at") > 0).alias("n_lines"))


def document_licenses(spark, tables: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
