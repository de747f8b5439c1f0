"""Jobs that are stopped, restarted or repeated give what one uninterrupted run would.

All records are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from streamtally.plans import jobs
from streamtally.plans.landing import land_metrics, landed
from streamtally.schemas import ENVELOPE, PINGS
from streamtally.sinks import batches
from streamtally.sinks.batches import current_folders, merge_batches, read_batches, write_batch
from streamtally.storage import stream_parquet

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def land(spark, folder, rows, schema=ENVELOPE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def visit(partition, offset, seconds, name="u1"):
    return partition, offset, at(seconds), json.dumps({"timeLong": int(at(seconds).timestamp() * 1000), "name": name})


def metric(partition, offset, seconds, value, isp="west"):
    message = {"labels": {"isp": isp, "business": "video"}, "name": "x", "timestamp": "2026-03-02 00:00:00", "value": value}
    return partition, offset, at(seconds), json.dumps(message)


@pytest.fixture()
def merge_four(monkeypatch):
    """Merge already when four folders have come together, so that few batches are enough for a test."""
    monkeypatch.setattr(batches, "FAN_IN", 4)


def test_a_merge_that_stopped_half_way_is_ignored(spark, scratch, merge_four):
    for batch in range(4):
        write_batch(spark.createDataFrame([(batch,)], "x int"), scratch, batch)
    with pytest.raises(Exception, match="stopped"):
        merge_batches(spark, scratch, lambda rows: rows.withColumn("x", F.when(F.col("x") < 2, F.col("x")).otherwise(F.raise_error(F.lit("stopped")).cast("int"))))
    assert sorted(r.x for r in read_batches(spark, scratch).collect()) == list(range(4))
    assert merge_batches(spark, scratch, lambda rows: rows) and len(current_folders(spark, scratch)) == 1
    assert sorted(r.x for r in read_batches(spark, scratch).collect()) == list(range(4))


@pytest.mark.parametrize("flush_each", [False, True])
def test_one_line_per_window_with_a_late_partition(spark, scratch, flush_each):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    steps = [[visit(0, i, 2 * i) for i in range(200)], [visit(1, i, 2 * i) for i in range(90)] + [visit(1, 90, 181, "u2")], [visit(0, 200, 500)]]
    for i, rows in enumerate(steps):
        land(spark, topic, rows)
        jobs.visit_count_job(spark, topic, out, f"{scratch}/ckpt", flush=flush_each or i == 2)
    expected = ["(u1,2)"] * 90 + ["(u1,1)"] * 111 + ["(u2,1)"]
    assert sorted(r.line for r in jobs.visit_lines(out).lines(spark).collect()) == sorted(expected)


def test_activity_lines_across_a_stop_inside_a_window(spark, scratch):
    feed, lines = f"{scratch}/feed", jobs.activity_lines(f"{scratch}/out")
    for i, rows in enumerate([[(1, 0.2), (2, 4.1)], [(3, 5.9), (4, 6.0), (5, 300.0)]]):
        land(spark, feed, [(seq, at(s), "a", 0) for seq, s in rows], PINGS)
        jobs.windowed_count_job(spark, stream_parquet(spark, feed, PINGS), lines, f"{scratch}/ckpt", "2 seconds")
    got = sorted(r.line for r in lines.lines(spark).collect())
    assert got == [f"(a,Mon Mar 02 00:00:0{s} UTC 2026,{n})" for s, n in ((0, 1), (4, 2), (6, 1))]  # the last window is open


def test_words_of_text_files_added_later(spark, scratch):
    import os
    os.makedirs(f"{scratch}/feed")
    files = {"a.txt": "x  y \r\n\n x\ry\n", "b b.txt": "ü ü", "c.txt": ""}
    for name, text in files.items():
        with open(f"{scratch}/feed/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        jobs.file_word_job(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt")
    got = {(r.file_name.replace("%20", " "), r.word, r["count"]) for r in read_batches(spark, f"{scratch}/out/counts").collect()}
    assert got == {("a.txt", "x", 1), ("a.txt", "", 3), ("a.txt", "y", 1), ("a.txt", "x\ry", 1), ("b b.txt", "ü", 2)}


def event(offset, seconds, user, product=1, kind="purchase"):
    return 0, offset, at(seconds), json.dumps({"userID": user, "eventType": kind, "productID": product})


def test_purchases_wait_for_the_visits(spark, scratch):
    def visits(rows):
        land(spark, f"{scratch}/visits", [(0, o, at(s), json.dumps({"name": u, "bizID": b})) for o, s, u, b in rows])

    def events(rows):
        land(spark, f"{scratch}/events", [event(*r) for r in rows])

    def run(flush=False):
        jobs.attribution_job(spark, f"{scratch}/events", f"{scratch}/visits", f"{scratch}/out", f"{scratch}/ckpt", flush=flush)
        return {r.offset: (r.bizID, r.visit_ts and (r.visit_ts.replace(tzinfo=dt.timezone.utc) - START).seconds)
                for r in jobs.attributions(spark, f"{scratch}/out").collect()} if flush else None

    visits([(1, 0, "a", "first"), (2, 60, "a", "second"), (3, 60, "a", "third")])
    events([(1, 60, "a"), (2, 1860, "a"), (3, 1861, "a"), (4, 50, None), (5, 1000, "b"), (6, 70, "a", 1, "view"), (7, 70, "a", "x"), (8, 4000, "c", 1, "PURCHASE")])
    run()
    visits([(4, 900, "b", "late to land"), (5, 3990, "c", None), (3, 60, "a", "third")])
    run()
    events([(9, 4100, "c")])
    expected = {1: ("third", 60), 2: ("third", 60), 3: (None, None), 4: (None, None), 5: ("late to land", 900), 8: (None, 3990), 9: (None, 3990)}
    assert run(flush=True) == expected
    assert run(flush=True) == expected


def test_landing_again_gives_the_same_tables(spark, scratch):
    rows = [metric(0, 1, 10, 5), metric(0, 2, 20, 6), metric(0, 1, 10, 5), (0, 3, at(4000), metric(0, 1, 10, 5)[3]), metric(1, 1, 7300, -2),
            (1, 2, at(7300), "{bad"), (1, 2, at(7300), "{bad"), (1, 3, at(11000), None)]
    log = spark.createDataFrame(rows, ENVELOPE)
    hours = [(0, 2, 2, 0, 0, 11), (1, 1, 0, 1, 0, 0), (2, 2, 1, 0, 1, -2), (3, 1, 0, 0, 1, 0)]
    for _ in range(2):
        land_metrics(log, scratch)
        got = landed(spark, scratch, "hours").collect()
        assert sorted(((r.window_start.replace(tzinfo=dt.timezone.utc) - START).seconds // 3600, *r[1:]) for r in got) == hours
        assert landed(spark, scratch, "samples").count() == 3 and landed(spark, scratch, "quarantine").count() == 2
