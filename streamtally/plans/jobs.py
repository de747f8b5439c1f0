"""The streaming jobs: topic or feed in, windowed results out to stores and text.

Each job is a Structured Streaming query with a checkpoint (the read position) and a ``foreachBatch`` sink.  What a job
must remember is in tables of numbered batches beside its output or in its checkpoint folder: which records it has
read, and partial sums per batch.  Writing a batch again replaces just that batch, so a restart loses nothing and a
replayed batch doubles nothing.  ``available_now=True`` processes what the source holds and stops, which is how a
stored log is replayed; ``False`` keeps the job running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.coerce import millis_timestamp
from streamtally.functions.text import tuple_line
from streamtally.operators import decode as dec
from streamtally.operators.enrich import credit_purchases, enrich, enrich_as_of
from streamtally.operators.traffic import add_up_parts, to_kv_records, traffic_parts
from streamtally.operators.visits import mark_late_events, visits_per_user
from streamtally.operators.windows import window_aggregate
from streamtally.operators.words import tokenize
from streamtally.sinks import store as kv
from streamtally.sinks.batches import BATCH, merge_batches, read_batches, write_batch
from streamtally.sinks.text import write_text
from streamtally.sinks.window_lines import WindowLines
from streamtally.sources.files import read_lines
from streamtally.sources.topic import read_topic, read_topic_from_latest
from streamtally.streaming.runner import run_until_done, start
from streamtally.streaming.seen import merge_seen, unseen_records


def traffic_job(spark: SparkSession, topic: str, store: str, checkpoint: str,
                size: str = "10 seconds", as_coded: bool = False, topic_options: dict | None = None,
                available_now: bool = True, timeout_s: float | None = None, from_latest: bool = False):
    """Metric topic → per-window traffic sums → key-value store (``<isp>-<business>:<end ms>``).

    Bad messages are dropped and each record counts once.  No record is too late, however far its partition lags
    behind the others: every batch saves the sums of its own records, and upserts the totals of the windows it touched.
    ``as_coded`` groups by business only and takes the ISP of each window's first record.  ``from_latest`` leaves out
    what the topic held when the job first started.
    """
    stream = read_topic_from_latest(spark, topic, checkpoint, topic_options) if from_latest else read_topic(spark, topic, topic_options)
    seen, parts = f"{checkpoint.rstrip('/')}/seen", f"{checkpoint.rstrip('/')}/parts"
    keys = ["window_start", "business"] if as_coded else ["window_start", "isp", "business"]

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end", "isp", "business").agg(
            F.sum("value").alias("value"), F.min("first").alias("first"), F.max(BATCH).alias(BATCH))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        labels = F.struct(F.col("labels.isp").alias("isp"), F.col("labels.business").alias("business")).alias("labels")
        samples = dec.decode_traffic(batch).select("partition", "offset", "arrival_ts", "value", labels).persist()
        try:
            write_batch(traffic_parts(unseen_records(samples, seen, epoch), size), parts, epoch)
        finally:
            samples.unpersist()
        every = read_batches(spark, parts, before=epoch + 1)
        touched = read_batches(spark, parts).filter(F.col(BATCH) == epoch)
        low, high = touched.agg(F.min("window_start"), F.max("window_start")).first()
        if low is None:
            return
        same = [F.col(f"every.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in keys]
        every = every.filter(F.col("window_start").between(low, high)).alias("every").join(touched.select(*keys).alias("touched"), same, "left_semi")
        kv.upsert(to_kv_records(add_up_parts(every, as_coded), first_isp=as_coded), store, epoch, ["key"])
        merge_seen(spark, seen, epoch)
        merge_batches(spark, parts, combine, epoch)
        kv.merge_kv(spark, store, epoch)

    query = start(stream, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
    return query


def visit_count_job(spark: SparkSession, topic: str, out: str, checkpoint: str, size: str = "2 seconds",
                    topic_options: dict | None = None, available_now: bool = True, timeout_s: float | None = None,
                    flush: bool = False):
    """Visit topic → drop late records (per-record watermark per partition) → counts per user and window.

    Each batch applies the late rule, going on from every partition's largest event time so far (``out/state``), and
    adds its counts to ``out``.  A window closes once every partition seen so far has passed its end.  :func:`visit_counts`
    reads the counts and :func:`visit_lines` the ``(name,count)`` lines of closed windows.  ``flush`` closes
    the open windows when a bounded replay ends.
    """
    stream = read_topic(spark, topic, topic_options)
    state, seen = f"{out}/state", f"{out}/seen"
    lines = visit_lines(out)

    def furthest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("partition").agg(F.max("max_event_ms").alias("max_event_ms"), F.max(BATCH).alias(BATCH))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        decoded = dec.decode_visits(batch).select("partition", "offset", "name", F.col("timeLong").alias("event_ms")).persist()
        visits = unseen_records(decoded, seen, epoch).withColumn("event_ts", millis_timestamp(F.col("event_ms"))).persist()
        try:
            prior = read_batches(spark, state, before=epoch)
            marked = mark_late_events(visits, size, prior=None if prior is None else furthest(prior).drop(BATCH))
            write_batch(visits.groupBy("partition").agg(F.max("event_ms").alias("max_event_ms")), state, epoch)
            lines.add(visits_per_user(marked.filter(~F.col("late")), size), epoch)
        finally:
            visits.unpersist()
            decoded.unpersist()
        (closed,) = furthest(read_batches(spark, state, before=epoch + 1)).agg(F.min("max_event_ms")).first()
        lines.close(spark, closed, epoch)
        merge_batches(spark, state, furthest, epoch)
        merge_seen(spark, seen, epoch)

    query = start(stream, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
        if flush:
            lines.flush(spark)
    return query


def visit_lines(out: str) -> WindowLines:
    """Counts and text lines of a visits job: ``(name,count)`` per user and closed window."""
    return WindowLines(out, ["name"], tuple_line(F.col("name"), F.col("count")))


def visit_counts(spark: SparkSession, out: str) -> DataFrame:
    """Total counts per window and name over all batches of a visits job, open windows included."""
    return visit_lines(out).counts(spark)


def activity_lines(out: str) -> WindowLines:
    """Counts and text lines of an activity job: ``(user,window start,count)``, with the start as Java prints a date."""
    start_text = F.date_format("window_start", "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    return WindowLines(out, ["user_id"], tuple_line(F.col("user_id"), start_text, F.col("count")))


def word_lines(out: str) -> WindowLines:
    """Counts and text lines of a words job: ``(word,count)``."""
    return WindowLines(out, ["word"], tuple_line(F.col("word"), F.col("count")))


def windowed_count_job(spark: SparkSession, stream: DataFrame, lines: WindowLines, checkpoint: str, size: str,
                       slide: str | None = None, available_now: bool = True, timeout_s: float | None = None, flush: bool = False):
    """Counts per key and window of ``arrival_ts`` of a stream, and a text line for each once the window is closed.

    Rows arrive in order, so a window closes when later ones come.  A window that is open when the job stops goes on
    after a restart.  ``flush`` closes the open windows when the feed has ended.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        lines.add(window_aggregate(batch, lines.keys, "arrival_ts", size, [F.count(F.lit(1)).alias("count")], slide=slide), epoch)
        (latest,) = batch.agg(F.max(F.unix_millis("arrival_ts"))).first()
        lines.close(spark, latest, epoch)

    query = start(stream, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
        if flush:
            lines.flush(spark)
    return query


def copy_topic(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    """Topic → table of its records in ``out``, each one once however often it was sent to the topic's log."""
    spark, seen = stream.sparkSession, f"{checkpoint.rstrip('/')}/seen"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        write_batch(unseen_records(batch, seen, epoch), out, epoch)
        batch.unpersist()
        merge_seen(spark, seen, epoch)

    query = start(stream, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
    return query


def enrichment_job(spark: SparkSession, topic: str, docs: DataFrame, out: str, checkpoint: str,
                   topic_options: dict | None = None, available_now: bool = True, timeout_s: float | None = None):
    """User event topic → valid events → left join with the user documents → rows and text lines.

    The documents are read and parsed once, when the job starts; events without a document get a null age.  Rows go to
    ``out/rows`` (Parquet) and ``out/lines`` (tuple text), one folder per batch.
    """
    seen = f"{checkpoint.rstrip('/')}/seen"
    ages = dec.parse_user_docs(docs).select("doc_id", "age").persist()

    def on_batch(batch: DataFrame, epoch: int) -> None:
        events = dec.filter_valid_events(dec.extract_user_events(batch)).persist()
        try:
            write_batch(enrich(unseen_records(events, seen, epoch).drop("arrival_ts"), ages, "userID", "doc_id", ["age"]), f"{out}/rows", epoch)
        finally:
            events.unpersist()
        write_text(spark.read.parquet(f"{out}/rows/{BATCH}={epoch}"), f"{out}/lines", batch_id=epoch)
        merge_seen(spark, seen, epoch)

    query = start(read_topic(spark, topic, topic_options), checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
        ages.unpersist()
    return query


def file_word_job(spark: SparkSession, folder: str, out: str, checkpoint: str, sep: str = " ",
                  available_now: bool = True, timeout_s: float | None = None):
    """Folder of text files → words per file → counts in ``out/counts`` and ``(file,word,count)`` lines in ``out/lines``.

    A file belongs to one batch as a whole, so its counts are final once they are written.  Files that are added later
    are taken up as they come, and none is read twice, also after a restart.
    """
    words = tokenize(read_lines(spark, folder).select("file_name", "value"), sep)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        write_batch(batch.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count")), f"{out}/counts", epoch)
        written = read_batches(spark, f"{out}/counts").filter(F.col(BATCH) == epoch)
        write_text(written.select("file_name", "word", "count"), f"{out}/lines", batch_id=epoch)

    query = start(words, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
    return query


def enrichment_as_of_arrival_job(spark: SparkSession, topic: str, index: Callable[[], DataFrame], out: str, checkpoint: str,
                                 topic_options: dict | None = None, available_now: bool = True, timeout_s: float | None = None):
    """User event topic → valid events → the age that each user's document held when the event arrived.

    ``index()`` gives all versions of the documents (:func:`streamtally.operators.enrich.document_versions`).  It is
    called for every batch, so changes made while the job runs are taken up.  Rows go to ``out``, one batch each.
    """
    seen = f"{checkpoint.rstrip('/')}/seen"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        events = dec.filter_valid_events(dec.extract_user_events(batch)).persist()
        try:
            write_batch(enrich_as_of(unseen_records(events, seen, epoch), index()), out, epoch)
        finally:
            events.unpersist()
        merge_seen(spark, seen, epoch)

    query = start(read_topic(spark, topic, topic_options), checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
    return query


def attribution_job(spark: SparkSession, events: str, visits: str, out: str, checkpoint: str, within: str = "30 minutes",
                    available_now: bool = True, timeout_s: float | None = None, flush: bool = False):
    """User event topic and visit topic → each purchase with its user's last visit within ``within`` before it.

    Either topic may run ahead, so a purchase waits until every partition of both has been read past its arrival time;
    then its credit is written to ``out`` (:func:`attributions` reads it).  Visits are kept for ``within`` longer than
    that, and are then left out when their batches are merged.  ``flush`` settles the purchases that
    still wait when a bounded replay ends.
    """
    state = checkpoint.rstrip("/")
    span = F.expr(f"INTERVAL {within}")

    def furthest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("topic", "partition").agg(F.max("arrival_ts").alias("arrival_ts"), F.max(BATCH).alias(BATCH))

    def settled(before: int):
        """The time up to which all partitions have been read; it never falls when a partition appears that is behind."""
        rows = read_batches(spark, f"{state}/settled", before)
        return None if rows is None else rows.agg(F.max("arrival_ts")).first()[0]

    def settle(epoch: int, since, until, version: int) -> None:
        waiting = read_batches(spark, f"{state}/purchases", before=epoch + 1)
        if until is not None:
            waiting = waiting.filter(F.col("arrival_ts") < F.lit(until))
        if since is not None:
            waiting = waiting.filter((F.col("arrival_ts") >= F.lit(since)) | (F.col(BATCH) == epoch))
        known = read_batches(spark, f"{state}/visits", before=epoch + 1)
        (oldest,) = waiting.agg(F.min("arrival_ts") - span).first()
        if oldest is not None:
            write_batch(credit_purchases(waiting.drop(BATCH), known.filter(F.col("arrival_ts") >= F.lit(oldest)), span), out, version)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            for topic, decode in (("purchases", dec.purchases), ("visits", dec.named_visits)):
                rows = decode(batch.filter(F.col("topic") == topic).drop("topic")).persist()
                write_batch(unseen_records(rows, f"{state}/seen-{topic}", epoch), f"{state}/{topic}", epoch)
                rows.unpersist()
            write_batch(batch.groupBy("topic", "partition").agg(F.max("arrival_ts").alias("arrival_ts")), f"{state}/progress", epoch)
        finally:
            batch.unpersist()
        ends = furthest(read_batches(spark, f"{state}/progress", before=epoch + 1))
        topics, until = ends.agg(F.count_distinct("topic"), F.min("arrival_ts")).first()
        since = settled(epoch)
        until = max(t for t in (since, until) if t is not None) if topics == 2 else since
        write_batch(spark.createDataFrame([(until,)], "arrival_ts timestamp").coalesce(1), f"{state}/settled", epoch)
        if until is not None:
            settle(epoch, since, until, 2 * epoch)
        merge_seen(spark, f"{state}/seen-purchases", epoch)
        merge_seen(spark, f"{state}/seen-visits", epoch)
        merge_batches(spark, f"{state}/progress", furthest, epoch)
        if since is not None:
            merge_batches(spark, f"{state}/purchases", lambda rows: rows.filter(F.col("arrival_ts") >= F.lit(since)), epoch)
            merge_batches(spark, f"{state}/visits", lambda rows: rows.filter(F.col("arrival_ts") >= F.lit(since) - span), epoch)

    both = read_topic(spark, events).withColumn("topic", F.lit("purchases")).unionByName(
        read_topic(spark, visits).withColumn("topic", F.lit("visits")))
    query = start(both, checkpoint, on_batch, "append", available_now, processing_time="5 seconds")
    if available_now:
        run_until_done(query, timeout_s)
        rows = read_batches(spark, f"{state}/settled") if flush else None
        if rows is not None:
            last = rows.agg(F.max(BATCH)).first()[0]
            settle(last, settled(last + 1), None, 2 * last + 1)
    return query


def attributions(spark: SparkSession, out: str) -> DataFrame:
    """One row per purchase settled by an attribution job."""
    return kv.read_store(spark, out, ["partition", "offset"])


def word_stream(lines: DataFrame, sep: str) -> DataFrame:
    return tokenize(lines.select("arrival_ts", "value"), sep)
