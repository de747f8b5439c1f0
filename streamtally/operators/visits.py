"""Visit counts on event time, and the per-record late-event rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.coerce import millis_timestamp
from streamtally.functions.times import duration_ms, window_start_ms
from streamtally.operators.decode import decode_visits
from streamtally.operators.records import dedupe_records
from streamtally.operators.sequences import number_chunk, running_max_before
from streamtally.operators.windows import window_aggregate


def visit_records(log: DataFrame, columns=("name", "bizID")) -> DataFrame:
    """Decoded visit records, one per (partition, offset), with ``event_ms`` and ``event_ts``.

    Only ``partition``, ``offset``, ``arrival_ts``, ``timeLong`` and ``columns``
    pass through the record-key shuffle.
    """
    decoded = decode_visits(log).select("partition", "offset", "arrival_ts", "timeLong", *columns)
    visits = dedupe_records(decoded)
    return (visits.withColumn("event_ms", F.col("timeLong"))
                  .withColumn("event_ts", millis_timestamp(F.col("event_ms"))))


def mark_late_events(df: DataFrame, size: str = "2 seconds", event_col: str = "event_ms",
                     partition_col: str = "partition", order_col: str = "offset",
                     chunk: int = 1 << 20, prior: DataFrame | None = None) -> DataFrame:
    """Flag each record that a zero-delay, per-record watermark would drop.

    Within a partition in ``order_col`` order, a record is late when its
    window end minus 1 ms is at most the largest event time of the earlier
    records.  The running maximum is taken inside fixed offset ranges of
    ``chunk`` (one bounded sort per range, never a whole partition in one
    task), and the maximum of all earlier ranges comes from a small
    per-range table.  ``prior`` optionally gives ``partition, max_event_ms``
    carried over from earlier input (a previous micro-batch); it has one row
    per topic partition, so it is broadcast.
    Adds ``late`` (boolean) and ``prior_max_ms``.
    """
    size_ms = duration_ms(size)
    rows = running_max_before(df, [partition_col], [order_col], number_chunk(F.col(order_col), chunk),
                              F.col(event_col), "prior_max_ms")
    if prior is not None:
        seed = prior.select(F.col("partition").alias(partition_col), F.col("max_event_ms").alias("_seed"))
        rows = (rows.join(F.broadcast(seed), partition_col, "left")
                    .withColumn("prior_max_ms", F.greatest("prior_max_ms", "_seed")).drop("_seed"))
    window_end = window_start_ms(F.col(event_col), size_ms) + F.lit(size_ms)
    prior_max = F.col("prior_max_ms")
    late = prior_max.isNotNull() & (window_end - F.lit(1) <= prior_max)
    return rows.withColumn("late", late)


def drop_late_events(df: DataFrame, size: str = "2 seconds", **kwargs) -> DataFrame:
    """Records kept by the per-record watermark rule (see :func:`mark_late_events`)."""
    return mark_late_events(df, size, **kwargs).filter(~F.col("late")).drop("late", "prior_max_ms")


def visits_per_user(visits: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Count visits per event-time window and ``name`` (null is its own group)."""
    return window_aggregate(visits, ["name"], "event_ts", size, [F.count(F.lit(1)).alias("count")])
