"""Streams equal batch runs across restarts, and plans have the intended shape."""

import os

from pyspark.sql import functions as F

from streamtally.operators import traffic as tr
from streamtally.plans import jobs, metrics
from streamtally.plans.tables import log


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_traffic_sum_plan_shuffles_twice_and_prunes_columns(spark, sf_dir):
    df = tr.traffic_by_isp_business(tr.traffic_samples(log(spark, sf_dir, "metric_log")))
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in text and "Sort [" not in text
    physical = df._jdf.queryExecution().executedPlan()
    assert "BatchEvalPython" not in physical.toString() and "ArrowEvalPython" not in physical.toString()
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<partition:int,offset:bigint,arrival_ts:timestamp,value:string>" in scan


def test_start_position_filter_reaches_the_scan(spark, sf_dir):
    df = metrics.read_from_timestamp(spark, sf_dir)
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in df._jdf.queryExecution().sparkPlan().toString()


def test_visit_job_writes_lines_of_closed_windows_only(spark, sf_dir, scratch):
    from streamtally.plans.tables import path_of
    from streamtally.sinks.text import read_text
    jobs.visit_count_job(spark, path_of(sf_dir, "visit_log"), f"{scratch}/out", f"{scratch}/ckpt")
    counts = jobs.visit_counts(spark, f"{scratch}/out")
    lines = sorted(r.line for r in read_text(spark, f"{scratch}/out/lines").collect())
    state = spark.read.parquet(f"{scratch}/out/state").groupBy().agg(F.min("max_event_ms")).first()[0]
    closed = counts.filter(F.unix_millis("window_end") - 1 <= state)
    assert lines and lines == sorted(r.line for r in closed.collect())


def test_visit_job_writes_the_line_of_a_long_window(spark, scratch):
    """Made-up visits: a window of two hours is open when the job stops and closes after the restart."""
    import datetime as dt

    from streamtally.schemas import ENVELOPE
    from streamtally.sinks.text import read_text

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for offset, minutes in enumerate((90, 130)):
        at = start + dt.timedelta(minutes=minutes)
        row = (0, offset, at, f'{{"timeLong":{int(at.timestamp() * 1000)},"name":"u1"}}')
        spark.createDataFrame([row], ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        jobs.visit_count_job(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/checkpoint", size="2 hours")
    assert [r.line for r in read_text(spark, f"{scratch}/out/lines").collect()] == ["(u1,1)"]


def _land_files(spark, scratch, name, files):
    """Made-up visits: each file of the log holds ten records, the first of them a copy from the file before."""
    import datetime as dt

    from streamtally.schemas import ENVELOPE

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for i in range(files):
        rows = [(0, n, start, f'{{"timeLong":{int(start.timestamp() + n) * 1000},"name":"u1"}}') for n in range(9 * i, 9 * i + 10)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")


def _batches(folder):
    return len([n for n in os.listdir(f"{folder}/commits") if n.isdigit()])


def test_a_large_topic_is_copied_in_several_batches(spark, scratch, monkeypatch):
    from streamtally.plans import metrics

    _land_files(spark, scratch, "metric_log", 3)
    monkeypatch.setattr(metrics.src, "BATCH_BYTES", 1)
    monkeypatch.setattr(metrics, "work_dir", lambda spark, name: f"{scratch}/{name}")
    assert sorted(r["offset"] for r in metrics.read_metric_topic(spark, scratch).collect()) == list(range(28))
    assert _batches(f"{scratch}/topic-copy-ckpt") == 3


def test_many_small_files_are_counted_in_one_batch(spark, scratch, monkeypatch):
    from streamtally.plans import visits

    _land_files(spark, scratch, "visit_log", 5)
    monkeypatch.setattr(visits, "work_dir", lambda spark, name: f"{scratch}/{name}")
    counts = visits.watermark_visit_counts(spark, scratch).collect()
    assert [r["count"] for r in counts] == [2] * 22  # the last of 46 visits leave their window open
    assert _batches(f"{scratch}/watermark-visits-ckpt") == 2  # the second one only closes windows
