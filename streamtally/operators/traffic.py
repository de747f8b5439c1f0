"""Traffic sums of metric samples per label and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import null_text, store_key, tuple_line
from streamtally.functions.times import duration_ms
from streamtally.operators.decode import decode_traffic
from streamtally.operators.records import dedupe_records
from streamtally.operators.windows import window_aggregate


def traffic_samples(log: DataFrame, on_error: str = "drop", labels: list[str] | None = None,
                    columns=("arrival_ts", "name", "timestamp", "value")) -> DataFrame:
    """Good traffic samples of a metric log, one per record.

    Decodes first, keeps ``partition``, ``offset``, the chosen ``columns`` and a
    ``labels`` struct narrowed to ``labels`` (all twelve when None), and only
    then removes doubled export rows, so the record-key shuffle carries just
    those columns.  Producer re-sends at other offsets are separate records
    and count again.
    """
    decoded = decode_traffic(log, on_error)
    label_col = F.col("labels") if labels is None else F.struct(
        *[F.col(f"labels.{n}").alias(n) for n in labels]).alias("labels")
    return dedupe_records(decoded.select("partition", "offset", *columns, label_col))


def traffic_by_isp_business(samples: DataFrame, size: str = "10 seconds",
                            time_col: str = "arrival_ts", slide: str | None = None) -> DataFrame:
    """Sum of ``value`` per window and (isp, business); a null ISP is its own group."""
    flat = samples.select(time_col, F.col("labels.isp").alias("isp"),
                          F.col("labels.business").alias("business"), "value")
    return window_aggregate(flat, ["isp", "business"], time_col, size,
                            [F.sum("value").alias("value")], slide=slide)


def traffic_by_business(samples: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Sum per window and business only; ``isp`` is that of the window's first record."""
    return add_up_parts(traffic_parts(samples, size), by_business=True).select("window_start", "window_end", "isp", "business", "value")


def order_in_window(size: str) -> Column:
    """The place of a record in its window by ``(arrival_ts, partition, offset)``, as one number.

    It is repeatable after any shuffle, unlike ``first()``, and its minimum is found without sorting, unlike a struct's.
    """
    since = F.pmod(F.unix_micros("arrival_ts"), F.lit(1000 * duration_ms(size))).cast("decimal(13,0)")
    return (since * F.lit(10**6).cast("decimal(7,0)") + F.col("partition")).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + F.col("offset")


def traffic_parts(samples: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Sums of some samples per window, ISP and business, and the place of the ``first``; :func:`add_up_parts` joins them."""
    flat = samples.select("arrival_ts", order_in_window(size).alias("first"), F.col("labels.isp").alias("isp"),
                          F.col("labels.business").alias("business"), "value")
    return window_aggregate(flat, ["isp", "business"], "arrival_ts", size, [F.sum("value").alias("value"), F.min("first").alias("first")])


def add_up_parts(parts: DataFrame, by_business: bool = False) -> DataFrame:
    """Sums per window, ISP and business, or per window and business with the ISP of the window's first record."""
    if by_business:
        return parts.groupBy("window_start", "window_end", "business").agg(F.min_by("isp", "first").alias("isp"), F.sum("value").alias("value"))
    return parts.groupBy("window_start", "window_end", "isp", "business").agg(F.sum("value").alias("value"))


def traffic_by_label(samples: DataFrame, keys: dict, size: str = "10 seconds",
                     with_samples: bool = False) -> DataFrame:
    """Sum per window and any labels or computed keys, given as ``{name: Column}``."""
    flat = samples.select("arrival_ts", "value", *[c.alias(n) for n, c in keys.items()])
    aggs = [F.sum("value").alias("value")]
    if with_samples:
        aggs.append(F.count(F.lit(1)).alias("samples"))
    return window_aggregate(flat, list(keys), "arrival_ts", size, aggs)


def to_kv_records(sums: DataFrame, first_isp: bool = False) -> DataFrame:
    """Store records: key ``<isp>-<business>:<window end ms>``, value the sum as text.

    Keys are stamped with the window end rather than the write-time clock, so a
    retried batch overwrites its own keys.  ``first_isp`` is for sums per business whose ISP is that of the first
    record: an earlier record may still come and change the key, so an ``owner`` made of window and business lets the
    new key replace the old one.
    """
    end = F.unix_millis(F.col("window_end"))
    owner = F.concat(null_text(F.col("business")), F.lit(":"), end.cast("string"), F.lit(":"))
    return sums.select(
        store_key(F.col("isp"), F.col("business"), end).alias("key"),
        F.col("value").cast("string").alias("value"),
        *([owner.alias("owner")] if first_isp else []),
    )


def to_tuple_lines(sums: DataFrame, cols=("isp", "business", "value")) -> DataFrame:
    """One text line ``(a,b,c)`` per row."""
    return sums.select(tuple_line(*[F.col(c) for c in cols]).alias("line"))
