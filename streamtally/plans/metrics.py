"""Metric-topic queries over a stored metric log: decoding, traffic sums, store jobs, analytics.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame; jobs that write (stores, text, tables) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import analytics as an
from streamtally.operators import decode as dec
from streamtally.operators import records as rec
from streamtally.operators import traffic as tr
from streamtally.operators.billing import burstable_bill
from streamtally.operators.spans import pauses
from streamtally.operators.windows import window_aggregate
from streamtally.plans import jobs
from streamtally.plans.landing import land_metrics, landed
from streamtally.plans.tables import log, path_of, table
from streamtally.session import work_dir
from streamtally.sinks import store as kv
from streamtally.sinks.batches import BATCH, read_batches
from streamtally.sinks.text import read_text, write_text
from streamtally.sources import topic as src

ENVELOPE_KEYS = ["partition", "offset", "arrival_ts"]


def _samples(spark: SparkSession, data_dir: str, labels: list[str] | None = None,
             columns=("arrival_ts", "value")) -> DataFrame:
    """Good samples, one per record, carrying only ``columns`` and the ``labels`` named."""
    return tr.traffic_samples(log(spark, data_dir, "metric_log"), labels=labels, columns=columns)


# -- decoding -----------------------------------------------------------------

def decode_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good traffic samples: envelope, nested labels, UTC sample time, integer value."""
    return _samples(spark, data_dir, None, ("arrival_ts", "name", "timestamp", "value")).select(
        *ENVELOPE_KEYS, "labels", "name", "timestamp", "value")


def decode_traffic_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic decode that fails the job on the first bad (present) message."""
    out = tr.traffic_samples(log(spark, data_dir, "metric_log"), on_error="fail")
    return out.select(*ENVELOPE_KEYS, "labels", "name", "timestamp", "value")


def decode_raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-object metric messages in the raw shape (time and value as text)."""
    raw = dec.decode_raw_metrics(log(spark, data_dir, "metric_log").drop("arrival_ts"))
    return rec.dedupe_records(raw)


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISP and business beside each good sample's value."""
    return dec.project_labels(_samples(spark, data_dir, ["isp", "business"])).select(*ENVELOPE_KEYS, "isp", "business", "value")


def event_time_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric record's event time in epoch ms from its timestamp text."""
    out = dec.event_time_from_text(log(spark, data_dir, "metric_log"))
    return rec.dedupe_records(out.select("partition", "offset", "event_ms"))


def quarantine_bad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad metric records with the first reason that applies, written to a quarantine table."""
    bad = rec.dedupe_records(dec.quarantine_metrics(log(spark, data_dir, "metric_log")))
    path = work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after removing producer re-sends (first offset per identical text)."""
    return rec.dedupe_resent_payloads(log(spark, data_dir, "metric_log"))


# -- reading positions --------------------------------------------------------

def read_from_timestamp(spark: SparkSession, data_dir: str,
                        start: datetime = datetime(2026, 3, 2, 1, 30, tzinfo=timezone.utc)) -> DataFrame:
    """Records appended at or after ``start`` (default 2026-03-02 01:30 UTC)."""
    return rec.dedupe_records(src.read_from_position(log(spark, data_dir, "metric_log"), start))


def read_from_offsets(spark: SparkSession, data_dir: str, skip: int = 1000) -> DataFrame:
    """Records at or after a start offset per partition: the partition's first offset plus ``skip``."""
    envelope = log(spark, data_dir, "metric_log")
    starts = envelope.groupBy("partition").agg((F.min("offset") + F.lit(skip)).alias("start_offset"))
    return rec.dedupe_records(src.read_from_position(envelope, starts))


def read_metric_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole metric topic from earliest into the envelope, once per record."""
    out = work_dir(spark, "topic-copy")
    stream = src.read_topic(spark, path_of(data_dir, "metric_log"), {"maxBytesPerTrigger": str(src.BATCH_BYTES)})
    jobs.copy_topic(stream, out, work_dir(spark, "topic-copy-ckpt"))
    return read_batches(spark, out).drop(BATCH)


# -- traffic sums -------------------------------------------------------------

def traffic_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and 10 s arrival window, ISP of the window's first record (as coded)."""
    return tr.traffic_by_business(_samples(spark, data_dir, ["isp", "business"]), "10 seconds")


def traffic_by_isp_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISP and business and 10 s arrival window."""
    return tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"]), "10 seconds")


def traffic_by_sn(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_by_label(_samples(spark, data_dir, ["sn"]), {"sn": F.col("labels.sn")}, "10 seconds")


def traffic_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_by_label(_samples(spark, data_dir, ["uid"]), {"uid": F.col("labels.uid")}, "10 seconds")


def traffic_by_city_device(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = {"city": F.col("labels.city"), "device": F.col("labels.device")}
    return tr.traffic_by_label(_samples(spark, data_dir, ["city", "device"]), keys, "1 minute")


def traffic_by_hostname_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_by_label(_samples(spark, data_dir, ["hostname"]), {"hostname": F.col("labels.hostname")},
                               "1 minute", with_samples=True)


def traffic_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISP and business per 10 s window of the sample's own time; late samples count."""
    return tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"], ("timestamp", "value")), "10 seconds",
                                    time_col="timestamp")


def traffic_sliding_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISP and business over 1-minute windows starting every 10 s."""
    return tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"]), "1 minute", slide="10 seconds")


def traffic_hourly(samples: DataFrame) -> DataFrame:
    flat = samples.select("arrival_ts", F.col("labels.isp").alias("isp"),
                          F.col("labels.business").alias("business"),
                          F.col("labels.hostname").alias("hostname"), "value")
    return window_aggregate(flat, ["isp", "business"], "arrival_ts", "1 hour", [
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("samples"),
        F.count_distinct("hostname").alias("hosts")])


def traffic_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums, sample and distinct-host counts, written as a table partitioned by hour."""
    rollup = traffic_hourly(_samples(spark, data_dir, ["isp", "business", "hostname"])).withColumn(
        "hour", F.date_format("window_start", "yyyy-MM-dd-HH"))
    path = work_dir(spark, "hourly-rollup")
    rollup.write.mode("overwrite").partitionBy("hour").parquet(path)
    return spark.read.parquet(path).select("window_start", "window_end", "isp", "business", "value",
                                           "samples", "hosts")


def traffic_share_by_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ISP's share of the hour's traffic; the total is a window over a few rows per hour."""
    from pyspark.sql import Window
    flat = _samples(spark, data_dir, ["isp"]).select("arrival_ts", F.col("labels.isp").alias("isp"), "value")
    sums = window_aggregate(flat, ["isp"], "arrival_ts", "1 hour", [F.sum("value").alias("value")])
    total = F.sum("value").over(Window.partitionBy("window_start"))
    return sums.withColumn("share", F.when(total != 0, F.col("value") / total))


def write_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(isp,business,sum)`` lines per 10 s window, written to a text folder and read back."""
    sums = tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"]), "10 seconds")
    path = work_dir(spark, "traffic-lines")
    write_text(sums.select("isp", "business", "value"), path, batch_id=0)
    return read_text(spark, path)


def metric_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the metric topic as tables, twice to show that a rerun changes nothing; the records of each hour accounted for."""
    out = work_dir(spark, "landing")
    for _ in range(2):
        land_metrics(log(spark, data_dir, "metric_log"), out)
    return landed(spark, out, "hours")


def stale_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series (host, business and metric) stopped reporting for over five minutes, and when it came back."""
    samples = _samples(spark, data_dir, ["hostname", "business"], ("arrival_ts", "name"))
    flat = samples.select("labels.hostname", "labels.business", "name", F.unix_micros("arrival_ts").alias("seen"))
    until = log(spark, data_dir, "metric_log").agg(F.unix_micros(F.max("arrival_ts")))
    series = ["hostname", "business", "name"]
    found = pauses(flat, series, "seen", 5 * 60_000_000, until)
    return found.select(*series, F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros("back_at").alias("back_at"))


def traffic_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's traffic in total, and the 95th percentile of its 5-minute sums, for which it is billed."""
    samples = _samples(spark, data_dir, ["uid"]).filter("labels.uid IS NOT NULL")
    sums = tr.traffic_by_label(samples, {"uid": F.col("labels.uid")}, "5 minutes")
    return burstable_bill(sums, "uid", "window_start", "value", 300)


# -- store jobs ---------------------------------------------------------------

def _store_with_snapshot(spark: SparkSession, data_dir: str) -> str:
    store = work_dir(spark, "kv-store")
    kv.seed(table(spark, data_dir, "store_snapshot").select("key", "value"), store, ["key"])
    return store


def traffic_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the traffic key-value table from the whole log in one batch (overwrite)."""
    sums = tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"]), "10 seconds")
    path = work_dir(spark, "kv-backfill")
    tr.to_kv_records(sums).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flagship streaming job over the metric log into a store seeded from the snapshot."""
    store = _store_with_snapshot(spark, data_dir)
    jobs.traffic_job(spark, path_of(data_dir, "metric_log"), store, work_dir(spark, "traffic-ckpt"))
    return kv.read_kv(spark, store)


def traffic_job_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store_with_snapshot(spark, data_dir)
    jobs.traffic_job(spark, path_of(data_dir, "metric_log"), store, work_dir(spark, "traffic-ckpt"),
                     as_coded=True)
    return kv.read_kv(spark, store)


def resume_from_checkpoint(spark: SparkSession, data_dir: str,
                           cut: datetime = datetime(2026, 3, 2, 1, 30, tzinfo=timezone.utc)) -> DataFrame:
    """Run the traffic job on the log before ``cut``, stop, land the rest and resume from the checkpoint.

    The topic folder receives the log in two segments, as a broker would
    hold it before and after the stop; the second run reads only the new
    segment and continues the window state from the checkpoint.
    """
    envelope = log(spark, data_dir, "metric_log")
    topic, checkpoint = work_dir(spark, "topic"), work_dir(spark, "traffic-ckpt")
    store = _store_with_snapshot(spark, data_dir)
    envelope.filter(F.col("arrival_ts") < F.lit(cut)).write.parquet(f"{topic}/segment=0")
    jobs.traffic_job(spark, topic, store, checkpoint)
    envelope.filter(F.col("arrival_ts") >= F.lit(cut)).write.parquet(f"{topic}/segment=1")
    jobs.traffic_job(spark, topic, store, checkpoint)
    return kv.read_kv(spark, store)


# -- analytics ----------------------------------------------------------------

def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = _samples(spark, data_dir, ["business"]).select("arrival_ts", F.col("labels.business").alias("business"),
                                                         "value")
    return an.approx_quantiles(flat, ["business"], "value", "arrival_ts", "1 hour")


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = _samples(spark, data_dir, ["business", "hostname"], ("arrival_ts",)).select(
        "arrival_ts", F.col("labels.business").alias("business"),
                                            F.col("labels.hostname").alias("hostname"))
    return an.approx_distinct(flat, ["business"], "hostname", "arrival_ts", "1 hour", "hosts")


def _minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    sums = tr.traffic_by_isp_business(_samples(spark, data_dir, ["isp", "business"]), "1 minute")
    return an.fill_windows(sums.select("window_start", "isp", "business", "value"), ["isp", "business"],
                           "1 minute")


def traffic_ewma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose ISP-business traffic exceeds 3x the EWMA (alpha 0.2) of the minutes before."""
    out = an.ewma_anomalies(_minute_sums(spark, data_dir), ["isp", "business"], alpha=0.2, factor=3.0)
    return out.select("window_start", "isp", "business", "value", "baseline", "spike")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead Holt forecast of each minute's traffic per ISP and business."""
    out = an.holt_forecast(_minute_sums(spark, data_dir), ["isp", "business"])
    return out.select("window_start", "isp", "business", "value", "forecast", "error")


def host_traffic_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster hosts by their traffic shares across businesses (k-means) and flag outliers.

    Business names are folded to lower case without surrounding spaces for the
    features, so rare spelling variants do not become dimensions.  A host is
    unusual when its distance to its cluster centre exceeds the cluster's mean
    distance plus three standard deviations.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.sql import Window

    samples = _samples(spark, data_dir, ["hostname", "business"], ("value",)).filter(
        F.col("labels.hostname").isNotNull())
    flat = samples.select(F.col("labels.hostname").alias("hostname"),
                          F.lower(F.trim(F.col("labels.business"))).alias("business"),
                          F.abs(F.col("value")).alias("value"))
    mix = flat.groupBy("hostname").pivot("business").agg(F.sum("value")).na.fill(0)
    businesses = [c for c in mix.columns if c != "hostname"]
    total = sum((F.col(f"`{b}`") for b in businesses), F.lit(0))
    shares = mix.select("hostname", *[F.when(total > 0, F.col(f"`{b}`") / total).otherwise(0.0)
                                      .alias(f"share_{i}") for i, b in enumerate(businesses)])
    features = VectorAssembler(inputCols=[f"share_{i}" for i in range(len(businesses))],
                               outputCol="features").transform(shares)
    n_hosts = features.count()
    model = KMeans(k=max(1, min(k, n_hosts)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centers = [c.tolist() for c in model.clusterCenters()]
    centers_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    assigned = model.transform(features)
    vec = F.array(*[F.col(f"share_{i}") for i in range(len(businesses))])
    center = centers_col[F.col("cluster")]
    dist = F.sqrt(F.aggregate(F.arrays_zip(vec.alias("a"), center.alias("b")), F.lit(0.0),
                              lambda acc, z: acc + (z["a"] - z["b"]) * (z["a"] - z["b"])))
    w = Window.partitionBy("cluster")
    top = F.array_max(F.arrays_zip(vec.alias("s"), F.array(*[F.lit(b) for b in businesses]).alias("b")))
    out = assigned.select("hostname", "cluster", dist.alias("distance"), top["b"].alias("top_business"))
    limit = F.avg("distance").over(w) + F.lit(3.0) * F.coalesce(F.stddev_pop("distance").over(w), F.lit(0.0))
    return out.withColumn("unusual", F.col("distance") > limit)


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and offset range per topic partition per arrival minute."""
    sized = log(spark, data_dir, "metric_log").select(
        "partition", "offset", "arrival_ts", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    records = rec.dedupe_records(sized)
    return window_aggregate(records, ["partition"], "arrival_ts", "1 minute", [
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("size").cast("bigint")).alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")])


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.offset_gaps(log(spark, data_dir, "metric_log"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and arrival minute: samples, largest lag and samples over a minute late."""
    flat = _samples(spark, data_dir, [], ("arrival_ts", "timestamp")).select(
        "partition", "arrival_ts",
        (F.unix_millis("arrival_ts") - F.unix_millis("timestamp")).alias("lag_ms"))
    return window_aggregate(flat, ["partition"], "arrival_ts", "1 minute", [
        F.count(F.lit(1)).alias("samples"), F.max("lag_ms").alias("max_lag_ms"),
        F.sum((F.col("lag_ms") > 60_000).cast("bigint")).alias("late_samples")])


def host_down_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive samples per host with status ``down``."""
    samples = _samples(spark, data_dir, ["hostname", "status"], ("timestamp",)).select(
        F.col("labels.hostname").alias("hostname"), "timestamp", "partition", "offset",
        F.col("labels.status").alias("status"))
    return an.status_runs(samples)
