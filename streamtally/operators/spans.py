"""Stretches of activity per key, split wherever nothing happens for a while.

Two times in the same aligned slot are less than a slot apart.  With slots as long as the pause that splits, all rows of
a slot belong together, and only one summary per key and slot is left to be put in order.  So no task sorts the rows
of a busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def busy_slots(df: DataFrame, keys: list[str], time: str, pause: int, also: list[str] | None = None) -> DataFrame:
    """``first``, ``last`` and ``rows`` per key and slot of ``pause`` units of the integer column ``time``.

    The columns ``also`` split the slots further, for counting what is in them.
    """
    slot = F.floor(F.col(time).cast("decimal(20,0)") / F.lit(pause)).alias("slot")
    return df.groupBy(*keys, slot, *(also or [])).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("rows"))


def since_previous(slots: DataFrame, keys: list[str]) -> tuple[Column, Column]:
    """The end of the previous slot of the same key, and the time from there to this slot's start; null for the first."""
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("slot"))
    return before, F.col("first").cast("decimal(20,0)") - before.cast("decimal(20,0)")


def sessions(df: DataFrame, keys: list[str], time: str, pause: int, distinct: str | None = None) -> DataFrame:
    """Sessions per key: a pause of at least ``pause`` starts a new one.

    Gives ``first``, ``last``, ``rows`` and, for a column named in ``distinct``, the number of its different values.
    """
    parts = busy_slots(df, keys, time, pause, [distinct] if distinct else None)
    slots = parts.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    _, quiet = since_previous(slots, keys)
    starts = slots.withColumn("_starts", F.coalesce((quiet >= pause).cast("int"), F.lit(1)))
    numbered = starts.withColumn("session", F.sum("_starts").over(Window.partitionBy(*keys).orderBy("slot"))).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("slot").alias("_slot"), "session")
    same = F.col("slot") == F.col("_slot")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    aggs = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows")]
    if distinct:
        aggs.append(F.count_distinct(distinct).alias("different"))
    return parts.join(numbered, same).groupBy(*keys, "session").agg(*aggs).drop("session")


def pauses(df: DataFrame, keys: list[str], time: str, longer_than: int, until: DataFrame) -> DataFrame:
    """Stretches of more than ``longer_than`` without a row: ``last_seen`` and ``back_at``, null if still quiet.

    ``until`` holds one row with one value: the time up to which rows have been read.
    """
    slots = busy_slots(df, keys, time, longer_than)
    before, quiet = since_previous(slots, keys)
    closed = slots.select(*keys, before.alias("last_seen"), F.col("first").alias("back_at"), quiet.alias("_quiet")).filter(F.col("_quiet") > longer_than)
    ends = slots.groupBy(*keys).agg(F.max("last").alias("last_seen")).join(F.broadcast(until.toDF("_until")))
    still = ends.filter(F.col("_until") - F.col("last_seen") > longer_than).select(*keys, "last_seen", F.lit(None).cast("long").alias("back_at"))
    return closed.drop("_quiet").unionByName(still)
