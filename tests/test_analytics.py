"""Queries without an exact SQL statement, checked against brute force or exact values.

Hand-built rows below are made up for the tests.
"""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from streamtally.plans import metrics


def test_quantiles_within_rank_bounds(spark, sf_dir):
    import numpy as np
    got = metrics.approx_traffic_quantiles(spark, sf_dir).collect()
    values = {}
    for r in metrics.decode_traffic(spark, sf_dir).select(
            F.date_trunc("hour", "arrival_ts").alias("h"), F.col("labels.business").alias("b"), "value").collect():
        values.setdefault((r.h, r.b), []).append(r.value)
    assert len(got) == len(values)
    for r in got:
        xs = np.sort(np.array(values[(r.window_start, r.business)]))
        n = len(xs)
        assert r.samples == n
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def brute_runs(rows, status="down"):
    runs, by_host = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        by_host.setdefault(r[0], []).append(r)
    for host, rs in by_host.items():
        cur = None
        for r in rs:
            if r[4] == status:
                cur = [r[1], r[1], 1] if cur is None else [cur[0], r[1], cur[2] + 1]
            elif cur is not None:
                runs.append((host, *cur))
                cur = None
        if cur is not None:
            runs.append((host, *cur))
    return sorted(runs)


def test_host_clusters_cover_every_host(spark, sf_dir):
    out = metrics.host_traffic_clusters(spark, sf_dir)
    hosts = metrics.decode_traffic(spark, sf_dir).select("labels.hostname").where("hostname is not null").distinct()
    assert out.count() == hosts.count()
    assert out.filter(F.col("distance") < 0).count() == 0


def test_watermark_counts_never_exceed_batch_counts(spark, sf_dir):
    from streamtally.plans import visits
    live = {(r.window_start, r.name): r["count"] for r in visits.watermark_visit_counts(spark, sf_dir).collect()}
    full = {(r.window_start, r.name): r["count"] for r in visits.visits_per_user(spark, sf_dir).collect()}
    assert live and all(k in full and c <= full[k] for k, c in live.items())
