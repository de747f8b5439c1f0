"""Time windows: tumbling and sliding aggregates, and per-window functions.

Windows are epoch-aligned, start included and end excluded, on any timestamp
column: the record's arrival time (the replayable stand-in for processing
time) or its own event time.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def window_aggregate(df: DataFrame, keys: Iterable, time_col: str, size: str, aggs: list[Column],
                     slide: str | None = None, finish: Callable[[DataFrame], DataFrame] | None = None
                     ) -> DataFrame:
    """Mergeable aggregates per key and window, then an optional finisher.

    Spark plans a partial aggregate before the shuffle and a final one after,
    so only one row per key, window and task crosses the network.  ``finish``
    sees the key, ``window_start`` and ``window_end`` beside the aggregates.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(win.alias("_w"), *_cols(keys)).agg(*aggs)
    out = grouped.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        *[c for c in grouped.columns if c != "_w"])
    return finish(out) if finish else out


def tumble(df: DataFrame, keys: Iterable, time_col: str, size: str, aggs: list[Column]) -> DataFrame:
    """Fixed windows of ``size`` on ``time_col``."""
    return window_aggregate(df, keys, time_col, size, aggs)


def slide(df: DataFrame, keys: Iterable, time_col: str, size: str, every: str,
          aggs: list[Column]) -> DataFrame:
    """Overlapping windows of ``size`` starting every ``every``; a row lands in size/every windows."""
    return window_aggregate(df, keys, time_col, size, aggs, slide=every)


def window_apply(df: DataFrame, keys: Iterable, time_col: str, size: str, order: list[str],
                 fields: list[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to all rows of one key and window, sorted by ``order``.

    The rows arrive as an array of structs ``(order..., fields...)`` sorted
    ascending; ``fn`` maps that array to any column (for several output rows,
    return an array and ``inline``/``explode`` it).  The buffered rows are the
    window's own rows, so this is for windows whose content is the result;
    prefer :func:`window_aggregate` when a mergeable aggregate will do.
    """
    rows = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order + fields])))
    out = window_aggregate(df, keys, time_col, size, [rows.alias("_rows")])
    return out.withColumn("result", fn(F.col("_rows"))).drop("_rows")


def tumble_by_event_time(df: DataFrame, keys: Iterable, size: str, aggs: list[Column],
                         time_col: str = "event_ts") -> DataFrame:
    """Fixed windows on the record's own time; on a stream, emitted once the watermark passes."""
    return window_aggregate(df, keys, time_col, size, aggs)


def tumble_by_arrival(df: DataFrame, keys: Iterable, size: str, aggs: list[Column],
                      time_col: str = "arrival_ts") -> DataFrame:
    """Fixed windows on arrival time, the replayable stand-in for processing time."""
    return window_aggregate(df, keys, time_col, size, aggs)


def slide_by_arrival(df: DataFrame, keys: Iterable, size: str, every: str, aggs: list[Column],
                     time_col: str = "arrival_ts") -> DataFrame:
    """Overlapping arrival-time windows of ``size`` starting every ``every``."""
    return window_aggregate(df, keys, time_col, size, aggs, slide=every)
