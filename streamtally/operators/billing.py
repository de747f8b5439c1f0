"""Burstable billing: charging an account for a high percentile of its traffic per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def burstable_bill(sums: DataFrame, account: str, window: str, value: str, window_seconds: int, free_part: int = 20) -> DataFrame:
    """``windows``, ``total`` and ``billable`` per account from its sums per window.

    The period runs from the first to the last window of any account.  One in ``free_part`` windows (rounded down), those
    with the account's largest sums, is free, and ``billable`` is the largest sum left.  Windows without a row count as
    0: their place in the order is worked out between the positive and the negative sums, so they are never built.  An
    account has at most one row per window, which bounds the list that is sorted.
    """
    period = sums.agg(((F.unix_seconds(F.max(window)) - F.unix_seconds(F.min(window))) / window_seconds + 1).cast("long").alias("windows"))
    each = sums.groupBy(account).agg(F.sum(value).alias("total"), F.sort_array(F.collect_list(value), asc=False).alias("_sums"))
    above = F.size(F.filter("_sums", lambda v: v > 0))
    not_below = F.size(F.filter("_sums", lambda v: v >= 0))
    empty = F.col("windows") - F.size("_sums")
    place = F.floor(F.col("windows") / free_part) + 1
    billable = (F.when(place <= above, F.get("_sums", (place - 1).cast("int")))
                .when(place <= not_below + empty, F.lit(0))
                .otherwise(F.get("_sums", (place - 1 - empty).cast("int"))))
    return each.join(F.broadcast(period)).select(account, "windows", "total", billable.cast("long").alias("billable"))
