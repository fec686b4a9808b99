"""What was known about a key at a given time.

Facts and events of a key are sorted together and the last fact is carried
forward. So that a key with very many rows isn't sorted in one task, this happens
day by day; each day starts with the last fact of the days before, which is found
from one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.times import utc_date


def openings(facts: DataFrame, key: str, fact: str, days: DataFrame | None = None) -> DataFrame:
    """Per key and day of ``facts(<key>, day, <fact>)``: the greatest earlier ``fact`` and how many came before.

    ``days(<key>, day)`` adds days that may have no facts of their own.
    """
    per_day = facts.groupBy(key, "day").agg(F.max(fact).alias("_last"), F.count(F.lit(1)).alias("_n"))
    if days is not None:
        others = days.select(key, "day").distinct().withColumns({"_last": F.lit(None).cast(facts.schema[fact].dataType), "_n": F.lit(0)})
        per_day = per_day.unionByName(others).groupBy(key, "day").agg(F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(key, "day", F.last("_last", ignorenulls=True).over(before).alias(fact),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n_before"))


def with_previous(facts: DataFrame, key: str, fact: str, time: str) -> DataFrame:
    """``<key>, <fact>, previous, number``: every fact with the one before it and its place among the key's facts.

    ``fact`` is a struct in order of time whose field ``time`` holds it.
    """
    dated = facts.select(key, utc_date(f"{fact}.{time}").alias("day"), fact)
    rows = dated.withColumns({"opens": F.lit(False), "n_before": F.lit(None).cast("bigint")}).unionByName(
        openings(dated, key, fact).withColumn("opens", F.lit(True)))
    in_day = Window.partitionBy(key, "day").orderBy(F.desc("opens"), fact)
    return rows.select(key, fact, "opens", F.lag(fact).over(in_day).alias("previous"),
                       (F.first("n_before").over(in_day) + F.row_number().over(in_day) - 1).alias("number")).where("not opens").drop("opens")


def as_of(events: DataFrame, facts: DataFrame, key: str, at: str, fact: str, time: str) -> DataFrame:
    """``events`` with ``fact``, the key's greatest fact at or before the event's time ``at``; null if there is none.

    Every event needs a key. ``facts(<key>, <fact>)`` is as for :func:`with_previous`.
    """
    happened = events.select(key, utc_date(at).alias("day"), F.col(at).alias("_at"), F.struct("*").alias("_event"))
    dated = facts.select(key, utc_date(f"{fact}.{time}").alias("day"), F.col(f"{fact}.{time}").alias("_at"), fact)
    opening = openings(dated.drop("_at"), key, fact, happened).drop("n_before")
    rows = happened.unionByName(dated, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "day").orderBy("_at", F.col("_event").isNotNull(), fact).rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.select("_event", F.last(fact, ignorenulls=True).over(so_far).alias(fact)).where("_event is not null")
    return carried.select("_event.*", fact)
