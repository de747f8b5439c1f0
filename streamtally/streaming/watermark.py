"""Event-time watermarks for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_watermark(df: DataFrame, col: str, delay: str = "0 seconds") -> DataFrame:
    """Declare ``col`` as the event time with an allowance of ``delay`` for disorder.

    ``col`` may hold epoch milliseconds (a long), which is turned into a
    timestamp first.  Spark advances the watermark between micro-batches, so a
    zero delay is slightly more lenient than a per-record watermark; for the
    strict per-record rule on a stored log use
    :func:`streamtally.operators.visits.drop_late_events`.
    """
    if dict(df.dtypes).get(col) in ("bigint", "int"):
        df = df.withColumn(f"{col}_ts", F.timestamp_millis(F.col(col)))
        col = f"{col}_ts"
    return df.withWatermark(col, delay)
