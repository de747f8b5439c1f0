"""Command-line launcher for the streaming jobs.

    python -m streamtally traffic --topic metrics --store s3a://b/kv --checkpoint s3a://b/ckpt \\
        --size "10 seconds" --option kafka.bootstrap.servers=broker:9092

``--once`` processes what the topic holds and stops (a replay or backfill);
without it the job keeps running on 5-second triggers.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streamtally.plans import jobs
from streamtally.session import configure


def _options(pairs):
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="streamtally")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("traffic", "traffic-as-coded", "visits", "enrichment"):
        p = sub.add_parser(name)
        p.add_argument("--topic", required=True, help="Kafka topic, or the folder of a stored log")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        p.add_argument("--option", action="append", help="source option key=value (kafka.* for Kafka)")
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        if name.startswith("traffic"):
            p.add_argument("--store", required=True, help="key-value store folder")
            p.add_argument("--size", default="10 seconds", help="window size")
        elif name == "visits":
            p.add_argument("--out", required=True, help="output folder (state, counts, lines)")
            p.add_argument("--size", default="2 seconds", help="window size")
        else:
            p.add_argument("--out", required=True, help="output folder (rows, lines)")
            p.add_argument("--docs", required=True, help="user documents table (Parquet)")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"streamtally-{args.job}").getOrCreate())
    opts = _options(args.option)
    if args.job.startswith("traffic"):
        query = jobs.traffic_job(spark, args.topic, args.store, args.checkpoint, size=args.size,
                                 as_coded=args.job == "traffic-as-coded", topic_options=opts,
                                 available_now=args.once)
    elif args.job == "visits":
        query = jobs.visit_count_job(spark, args.topic, args.out, args.checkpoint, size=args.size,
                                     topic_options=opts, available_now=args.once)
    else:
        docs = spark.read.parquet(args.docs)
        query = jobs.enrichment_job(spark, args.topic, docs, args.out, args.checkpoint,
                                    topic_options=opts, available_now=args.once)
    if not args.once:
        query.awaitTermination()


if __name__ == "__main__":
    main()
