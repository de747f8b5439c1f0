"""Visit-topic queries: decoding, event-time counts, late records and window contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.coerce import integer_or_null, millis_timestamp
from streamtally.operators import decode as dec
from streamtally.operators import records as rec
from streamtally.operators import visits as vi
from streamtally.operators.spans import sessions
from streamtally.operators.windows import window_aggregate, window_apply
from streamtally.plans import jobs
from streamtally.plans.tables import log, path_of
from streamtally.session import configure, work_dir
from streamtally.sinks.window_lines import WindowLines


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return vi.visit_records(log(spark, data_dir, "visit_log"))


def decode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rec.dedupe_records(dec.decode_visits(log(spark, data_dir, "visit_log")))
    return out.select("partition", "offset", "timeLong", "name", "bizID", "time", "message")


def event_time_from_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    out = dec.event_time_from_millis(log(spark, data_dir, "visit_log"))
    return rec.dedupe_records(out.select("partition", "offset", "event_ms"))


def drop_absent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.dedupe_records(dec.drop_absent_messages(log(spark, data_dir, "visit_log")))


def visits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user per 2 s event-time window over the whole log; late records count."""
    return vi.visits_per_user(_visits(spark, data_dir), "2 seconds")


def visits_per_user_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`visits_per_user` after removing producer re-sends of the same message."""
    kept = rec.dedupe_resent_payloads(log(spark, data_dir, "visit_log"))
    visits = dec.decode_visits(kept).withColumn("event_ts", millis_timestamp(F.col("timeLong")))
    return vi.visits_per_user(visits, "2 seconds")


def drop_late_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit records kept by a zero-delay per-record watermark, per partition in offset order."""
    kept = vi.drop_late_events(_visits(spark, data_dir), "2 seconds")
    return kept.select("partition", "offset", "event_ms", "name")


def late_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late (dropped) visit records per partition and 2 s event-time window."""
    marked = vi.mark_late_events(_visits(spark, data_dir), "2 seconds").filter(F.col("late"))
    out = window_aggregate(marked, ["partition"], "event_ts", "2 seconds",
                           [F.count(F.lit(1)).alias("dropped")])
    return out.select("partition", "window_start", "dropped")


def visit_window_bizids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids of each user's visits per 2 s event-time window, in (partition, offset) order."""
    out = window_apply(_visits(spark, data_dir), ["name"], "event_ts", "2 seconds",
                       ["partition", "offset"], ["bizID"], lambda rows: rows["bizID"])
    return out.select("window_start", "window_end", "name",
                      F.size("result").cast("bigint").alias("count"), F.col("result").alias("biz_ids"))


def visit_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_aggregate(_visits(spark, data_dir), ["name"], "event_ts", "2 seconds", [
        F.count(F.lit(1)).alias("count"), F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"), F.count_distinct("bizID").alias("biz_count")])


def visits_by_biz(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_aggregate(_visits(spark, data_dir), ["bizID"], "event_ts", "1 minute",
                            [F.count(F.lit(1)).alias("count")])


def visit_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the visits job over the stored topic; return the counts and their text lines."""
    return _run_visit_job(spark, data_dir).counts(spark).select("window_start", "window_end", "name", "count", "line")


def visit_count_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines that the visits job writes: ``(name,count)`` once per user and closed window."""
    return _run_visit_job(spark, data_dir).lines(spark)


def _run_visit_job(spark: SparkSession, data_dir: str) -> WindowLines:
    configure(spark)
    out = work_dir(spark, "visit-job")
    jobs.visit_count_job(spark, path_of(data_dir, "visit_log"), out, work_dir(spark, "visit-ckpt"), flush=True)
    return jobs.visit_lines(out)


def visit_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits in sessions that end after thirty quiet minutes, by the visits' own times."""
    parsed = dec.with_message(log(spark, data_dir, "visit_log"), ["timeLong", "name", "bizID"])
    visits = rec.dedupe_records(parsed.filter("_obj").select(
        "partition", "offset", "_msg.name", "_msg.bizID", integer_or_null(F.col("_msg.timeLong")).alias("event_ms")))
    found = sessions(visits.filter("name IS NOT NULL AND event_ms IS NOT NULL"), ["name"], "event_ms", 30 * 60_000, "bizID")
    return found.select("name", F.col("first").alias("first_ms"), F.col("last").alias("last_ms"), F.col("rows").alias("visits"),
                        F.col("different").alias("businesses"))


def watermark_visit_counts(spark: SparkSession, data_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Per-user counts per 2 s event-time window on a stream with Spark's own watermark, append output.

    Spark moves the watermark between micro-batches, so it is more lenient
    than the per-record rule; windows are emitted once the watermark passes
    their end, and the last open windows of a bounded replay are not emitted.
    """
    from streamtally.sources.topic import BATCH_BYTES, read_topic
    out, checkpoint = work_dir(spark, "watermark-visits"), work_dir(spark, "watermark-visits-ckpt")
    stream = read_topic(spark, path_of(data_dir, "visit_log"), {"maxBytesPerTrigger": str(BATCH_BYTES)})
    visits = (dec.decode_visits(stream).withColumn("event_ts", millis_timestamp(F.col("timeLong")))
              .withWatermark("event_ts", delay))
    counts = vi.visits_per_user(rec.dedupe_records(visits), "2 seconds")
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.schema(counts.schema).parquet(out)
