"""Landing the metric topic as tables: clean samples by hour, bad messages set aside, and an account of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.decode import with_metric_fields
from streamtally.storage import is_complete, list_folders


def land_metrics(log: DataFrame, out: str) -> None:
    """Write ``samples``, ``quarantine`` and ``hours`` from a metric log to a new version of the tables in ``out``.

    Samples leave out re-sent messages: good records whose partition holds the same text at a lower offset.  ``hours``
    counts the records of each hour by what became of them.  It is written last, and only then do readers take the new
    version, all tables at once.  So a run that stops half-way changes nothing, and another run gives the same tables.
    """
    spark = log.sparkSession
    versions = [int(name.partition("=")[2]) for name in list_folders(spark, out) if name.startswith("version=")]
    target = f"{out.rstrip('/')}/version={max(versions, default=0) + 1}"
    decoded = with_metric_fields(log).withColumn("hour", F.window("arrival_ts", "1 hour")["start"])
    bad = decoded.filter("_reason IS NOT NULL").select("partition", "offset", "arrival_ts", "hour", F.col("_reason").alias("reason"), "value")
    bad.distinct().withColumn("_hour", F.date_format("hour", "yyyy-MM-dd-HH")).write.partitionBy("_hour").parquet(f"{target}/quarantine")
    good = decoded.filter("_reason IS NULL").select(
        "partition", "offset", "arrival_ts", "hour", F.unhex(F.sha2("value", 256)).alias("digest"), F.col("_labels").alias("labels"),
        F.col("_name").alias("name"), F.col("_timestamp").alias("timestamp"), F.col("_value").alias("value")).distinct().persist()
    try:
        first = good.groupBy("partition", "digest").agg(F.min("offset").alias("offset")).drop("digest")
        kept = good.join(first, ["partition", "offset"], "left_semi").drop("digest")
        kept.withColumn("_hour", F.date_format("hour", "yyyy-MM-dd-HH")).write.partitionBy("_hour").parquet(f"{target}/samples")
        counts = good.groupBy("hour").agg(F.count(F.lit(1)).alias("good"))
        stored = spark.read.parquet(f"{target}/samples").groupBy("hour").agg(F.count(F.lit(1)).alias("stored"), F.sum("value").alias("value"))
        aside = spark.read.parquet(f"{target}/quarantine").groupBy("hour").agg(F.count(F.lit(1)).alias("bad"))
        hours = counts.join(stored, "hour", "left").join(aside, "hour", "full").fillna(0)
        hours.select(F.col("hour").alias("window_start"), (F.col("good") + F.col("bad")).alias("records"), "stored",
                     (F.col("good") - F.col("stored")).alias("resent"), "bad", "value").coalesce(1).write.parquet(f"{target}/hours")
    finally:
        good.unpersist()


def landed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table (``samples``, ``quarantine`` or ``hours``) of the newest version in ``out`` that was written to its end."""
    versions = sorted((int(v.partition("=")[2]) for v in list_folders(spark, out) if v.startswith("version=")), reverse=True)
    for version in versions:
        folder = f"{out.rstrip('/')}/version={version}"
        if is_complete(spark, f"{folder}/hours"):
            return spark.read.parquet(f"{folder}/{name}").drop("_hour")
    raise FileNotFoundError(f"nothing has landed in {out}")
