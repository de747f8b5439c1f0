"""Counts of generator pings per user and arrival window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.windows import tumble_by_arrival


def activity_counts(df: DataFrame, size: str = "2 seconds") -> DataFrame:
    """``user_id, window_start, window_end, count`` per arrival window; the row's own time is ignored.

    A hot user id is reduced map-side by the partial count before the shuffle.
    """
    out = tumble_by_arrival(df.select("arrival_ts", "user_id"), ["user_id"], size,
                            [F.count(F.lit(1)).alias("count")])
    return out.select("user_id", "window_start", "window_end", "count")
