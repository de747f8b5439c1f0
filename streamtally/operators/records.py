"""Record identity: doubled export rows and producer re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ["partition", "offset"]


def dedupe_records(df: DataFrame, keys=RECORD_KEY) -> DataFrame:
    """One row per record: rows equal in ``keys`` are copies of one record.

    Copies are identical rows, and they decode identically, so on a batch this
    is a ``distinct`` over the columns the caller kept: a hash aggregate with a
    map-side combine and no sort (``dropDuplicates`` on the key would buffer
    ``first()`` of every other column in a sort-based aggregate).  Project to
    the needed columns, keys included, before calling it, so the shuffle
    carries those columns only.  On a stream every key seen is
    remembered: a watermark would follow the furthest partition and drop the
    records of one that is read later, so do not set one before this.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def dedupe_resent_payloads(df: DataFrame) -> DataFrame:
    """Keep only the first record (lowest offset) of each identical text per partition.

    Records with a null value are all kept.  This is a ``min(offset)`` group-by
    on ``(partition, text digest)`` with partial aggregation, joined back on the
    record key: no window sorts a whole partition, and a hot payload is
    reduced map-side before the shuffle.
    """
    records = dedupe_records(df)
    # Group on a SHA-256 digest of the text: byte-equal texts share it, and the
    # shuffle carries 32 bytes instead of message bodies that can run to KBs.
    firsts = (records.filter(F.col("value").isNotNull())
              .groupBy("partition", F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"))
              .agg(F.min("offset").alias("offset"))
              .select("partition", "offset"))
    kept_texts = records.join(firsts, RECORD_KEY, "left_semi")
    nulls = records.filter(F.col("value").isNull())
    return kept_texts.unionByName(nulls)


def offset_gaps(df: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Holes in each partition's offset sequence.

    Offsets are bucketed into fixed ranges of ``chunk`` so each sort covers one
    range, not a whole partition.  The neighbour across a range boundary comes
    from a small per-range table (the smallest offset of the next non-empty
    range), so no gap is missed.
    """
    offs = df.select("partition", "offset").distinct().withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    w = Window.partitionBy("partition", "_chunk").orderBy("offset")
    inner = offs.withColumn("next_offset", F.lead("offset").over(w))
    bounds = offs.groupBy("partition", "_chunk").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    wb = Window.partitionBy("partition").orderBy("_chunk")
    cross = (bounds.withColumn("next_offset", F.lead("_lo").over(wb))
             .select("partition", F.col("_hi").alias("offset"), "next_offset")
             .filter(F.col("next_offset").isNotNull()))
    pairs = inner.filter(F.col("next_offset").isNotNull()).select("partition", "offset", "next_offset").unionByName(cross)
    return pairs.filter(F.col("next_offset") - F.col("offset") > 1).select(
        "partition",
        F.col("offset").alias("after_offset"),
        "next_offset",
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )
