"""Anti-joins and multiset differences between key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows_anti_join(rows: DataFrame, target_keys: DataFrame, key: str,
                       target_key: str | None = None) -> DataFrame:
    """Rows whose key equals no target key; all rows when the target is empty.

    A left anti equi-join: left duplicates and left null keys survive, and a
    null on the right matches nothing (unlike SQL ``NOT IN``). No broadcast is
    forced; the planner broadcasts the target only when its measured size is
    under the broadcast threshold and otherwise shuffles both sides.
    """
    target_key = target_key or key
    right = target_keys.select(F.col(target_key).alias(key))
    return rows.join(right, key, "left_anti")


def except_all_counts(left: DataFrame, right: DataFrame, key: str,
                      right_key: str | None = None, out: str = "copies") -> DataFrame:
    """Multiset difference as counts: ``key``, ``max(m - k, 0)`` where positive.

    One shuffle of partially aggregated counts instead of the row replication
    that ``exceptAll`` performs; nulls compare equal, as in ``EXCEPT ALL``.
    """
    right_key = right_key or key
    tagged = (left.select(F.col(key).alias(key), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col(right_key).alias(key), F.lit(0).alias("_l"),
                                        F.lit(1).alias("_r"))))
    counts = tagged.groupBy(key).agg((F.sum("_l") - F.sum("_r")).alias(out))
    return counts.where(F.col(out) > 0).select(key, F.col(out).cast("bigint").alias(out))


def expand_copies(counts: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Turn ``(key, copies)`` back into ``copies`` rows per key."""
    return counts.select(key, F.explode(F.sequence(F.lit(1), F.col(copies))).alias("_copy")).drop("_copy")
