"""Listing extraction from fetched cinema pages.

Pages are parsed where they are stored: ``mapInArrow`` hands Arrow batches
of ``(key columns, html)`` to the per-page selector, which emits one row per
matching element. Only the needed columns cross into Python, and pages that
cannot list anything are filtered out in the JVM first. One page at a time is
decoded, and its rows leave a few hundred pages later, so a task holds little
more than the batch it was handed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from marquee.functions.markup import select_elements
from marquee.functions.text import strip_unicode
from marquee.operators.parallelism import spread

LISTING_TAG = "div"
LISTING_CLASS = "poster__footer"
PAGES = 256  # pages between two batches of rows


def select_page_elements(pages: DataFrame, carry: list[str], html: str = "html",
                         tag: str = LISTING_TAG, class_token: str = LISTING_CLASS) -> DataFrame:
    """One row per matching element: the ``carry`` columns, ``pos``, ``depth``, ``text``.

    ``text`` is the element's descendant text, untrimmed; ``pos`` numbers the
    matches of a page from 1 in start-tag order. Timestamps cross into Python
    as microseconds, so the session's time zone can't shift them.
    """
    source = pages.select(*carry, html).where(F.col(html).isNotNull() & (F.length(html) > 0))
    times = [f.name for f in source.schema.fields if isinstance(f.dataType, TimestampType)]
    source = spread(source.withColumns({c: F.unix_micros(c) for c in times}))
    carried = [StructField(f.name, LongType() if f.name in times else f.dataType, True)
               for f in source.schema.fields if f.name in carry]
    out_schema = StructType(carried + [StructField("pos", IntegerType(), False),
                                       StructField("depth", IntegerType(), False),
                                       StructField("text", StringType(), True)])

    def extract(batches):
        import pyarrow as pa
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES):
                part = batch.slice(start, PAGES)
                found = [(row, *element) for row, page in enumerate(part.column(len(carry)))
                         for element in select_elements(page.as_py(), tag, class_token)]
                row, pos, depth, text = zip(*found, strict=True) if found else ((),) * 4
                keys = part.select(range(len(carry))).take(pa.array(row, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(pos, pa.int32()), pa.array(depth, pa.int32()), pa.array(text, pa.string())],
                    names=out_schema.names)

    return source.mapInArrow(extract, out_schema).withColumns({c: F.timestamp_micros(c) for c in times})


def listed_titles(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Titles listed on successfully fetched pages, stripped, duplicates kept.

    Keeps pages with status 200 and html; each ``div.poster__footer`` gives a
    row with ``pos`` and ``title`` (its text stripped of Unicode whitespace).
    """
    carry = carry or ["page_id", "cinema_id"]
    ok = pages.where(F.col("status_code") == 200)
    elements = select_page_elements(ok, carry)
    return elements.select(*carry, "pos", strip_unicode("text").alias("title"))
