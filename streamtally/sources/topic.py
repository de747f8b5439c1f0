"""Message topics: a live Kafka topic or a stored log with the same envelope.

Every reader returns ``partition int, offset bigint, arrival_ts timestamp,
value string``.  A stored log is a Parquet table (one file or a folder of
segments) exported from the broker; it is the offline twin of the topic and can
be read as a batch table or as a file stream.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.schemas import ENVELOPE
from streamtally.storage import is_complete, stream_parquet

BATCH_BYTES = 1 << 28  # of a stored log's files in one batch of a stream, so that neither batches nor their number grow much
ENVELOPE_COLUMNS = ["partition", "offset", "arrival_ts", "value"]


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("arrival_ts").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def _is_kafka(options: dict | None) -> bool:
    return bool(options) and any(k.startswith("kafka.") for k in options)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored message log into the envelope (declared schema)."""
    return _envelope(spark.read.schema(ENVELOPE).parquet(path))


def spread_splits(df: DataFrame, min_splits: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer than ``min_splits`` splits over that many tasks.

    A log stored as one large row group is one task; JSON decoding is the
    per-row cost, so such a scan is spread round-robin before decoding.  A scan
    that already has enough splits (every large log) is returned unchanged, so
    this never adds a shuffle at scale.  Default: half the cores.
    """
    want = min_splits or max(2, df.sparkSession.sparkContext.defaultParallelism // 2)
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_topic(spark: SparkSession, topic: str, options: dict | None = None) -> DataFrame:
    """Stream a topic from its earliest position into the envelope.

    With ``kafka.*`` options this subscribes to a Kafka topic (the Kafka
    connector must be on the classpath); otherwise ``topic`` is the path of a
    stored log and new segment files are picked up as they land.  Either way
    the read position lives in the query's checkpoint.
    """
    opts = dict(options or {})
    if _is_kafka(opts):
        opts.setdefault("startingOffsets", "earliest")
        raw = (spark.readStream.format("kafka").option("subscribe", topic)
               .options(**opts).load())
        return raw.select(
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    return _envelope(stream_parquet(spark, topic, ENVELOPE, opts))


def starting_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON for given per-partition offsets."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_from_position(df: DataFrame, position) -> DataFrame:
    """Restrict an envelope to records at or after a start position.

    ``position`` is ``"earliest"``, a ``datetime`` (records appended at or after
    it), or a DataFrame / dict of per-partition start offsets (records whose
    offset is at least their partition's start).  ``"latest"`` has no meaning
    for a stored table; use :func:`read_topic_from_latest` on a stream.
    On a Parquet log these are plain filters (or a broadcast semi join against
    the small per-partition table), so they reach the scan as pushed filters.
    """
    if isinstance(position, str):
        if position == "earliest":
            return df
        if position == "latest":
            raise ValueError("'latest' applies to a live stream, not to a stored log")
        position = datetime.fromisoformat(position)
    if isinstance(position, datetime):
        return df.filter(F.col("arrival_ts") >= F.lit(position))
    if isinstance(position, dict):
        spark = df.sparkSession
        position = spark.createDataFrame(
            [(int(p), int(o)) for p, o in position.items()], "partition int, start_offset bigint")
    if isinstance(position, DataFrame):
        # One row per topic partition: small by construction, so broadcast it.
        starts = F.broadcast(position.select("partition", "start_offset"))
        return (df.join(starts, "partition", "inner")
                  .filter(F.col("offset") >= F.col("start_offset"))
                  .drop("start_offset"))
    raise TypeError(f"unsupported start position: {position!r}")


def end_position(spark: SparkSession, topic: str, saved: str) -> dict[int, int]:
    """The last offset of each partition of a stored log at the first call; later calls read it from ``saved``."""
    if not is_complete(spark, saved):
        ends = read_log(spark, topic).groupBy("partition").agg(F.max("offset").alias("offset"))
        ends.coalesce(1).write.mode("overwrite").parquet(saved)
    return {r["partition"]: r["offset"] for r in spark.read.schema("partition int, offset long").parquet(saved).collect()}


def read_topic_from_latest(spark: SparkSession, topic: str, checkpoint: str, options: dict | None = None) -> DataFrame:
    """Stream only records appended after the job with this ``checkpoint`` first started.

    The position is taken once and kept in ``checkpoint``, so a restart also reads what was appended while the job was
    stopped.  Kafka: ``startingOffsets=latest``, which Spark keeps in the checkpoint itself.  A stored log: the last
    offset of each partition.  A partition that appears later is read from its beginning.
    """
    opts = dict(options or {})
    if _is_kafka(opts):
        return read_topic(spark, topic, opts | {"startingOffsets": "latest"})
    ends = end_position(spark, topic, f"{checkpoint.rstrip('/')}/start_position")
    # One comparison for each topic partition: the scan uses them to skip files that hold older records only.
    newer = reduce(lambda a, b: a | b, [(F.col("partition") == p) & (F.col("offset") > o) for p, o in sorted(ends.items())],
                   ~F.col("partition").isin(sorted(ends)))
    return read_topic(spark, topic, opts).filter(newer)
