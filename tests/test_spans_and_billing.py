"""Sessions, silent stretches and burstable bills against plain Python.  All rows are made up for the tests."""

import random

import pytest

from streamtally.operators.billing import burstable_bill
from streamtally.operators.spans import pauses, sessions


def test_a_pause_of_exactly_the_limit_splits(spark):
    rows = [("a", 0, "x"), ("a", 99, "y"), ("a", 199, "x"), ("a", 298, None), ("b", -1, None), ("b", -101, None), (None, 5, "x"),
            ("far", 2**63 - 1, "x"), ("far", -2**63, "x")]
    got = sessions(spark.createDataFrame(rows, "k string, t long, d string"), ["k"], "t", 100, "d").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("a", 0, 99, 2, 2), ("a", 199, 298, 2, 1), ("b", -101, -101, 1, 0), ("b", -1, -1, 1, 0), (None, 5, 5, 1, 1),
                                                        ("far", 2**63 - 1, 2**63 - 1, 1, 1), ("far", -2**63, -2**63, 1, 1)], key=repr)


def test_sessions_and_pauses_equal_a_sorted_scan(spark):
    r = random.Random(5)
    rows = [(r.choice("abc"), int(r.expovariate(1 / 40000)), r.choice("xyz")) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, d string")
    expected_sessions, expected_pauses, until = [], [], max(t for _, t, _ in rows)
    for key in "abc":
        run = []
        for t, d in sorted((t, d) for k, t, d in rows if k == key):
            if run and t - run[-1][0] >= 500:
                expected_sessions.append((key, run[0][0], run[-1][0], len(run), len({d for _, d in run})))
                run = []
            if run == [] and expected_sessions and expected_sessions[-1][0] == key and t - expected_sessions[-1][2] > 500:
                expected_pauses.append((key, expected_sessions[-1][2], t))
            run.append((t, d))
        expected_sessions.append((key, run[0][0], run[-1][0], len(run), len({d for _, d in run})))
        if until - run[-1][0] > 500:
            expected_pauses.append((key, run[-1][0], None))
    assert sorted(map(tuple, sessions(df, ["k"], "t", 500, "d").collect())) == sorted(expected_sessions)
    got = pauses(df.drop("d"), ["k"], "t", 500, df.groupBy().max("t"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected_pauses, key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_bills_with_empty_windows_and_negative_sums(spark, seed):
    r = random.Random(seed)
    windows = r.choice([3, 45, 100])
    sums = {(a, w): r.randint(-5, r.choice([0, 9])) for a in "abcd" for w in range(windows) if r.random() < r.choice([0.03, 0.9]) or w == 0 or (a == "a" and w == windows - 1)}
    df = spark.createDataFrame([(a, w * 300, v) for (a, w), v in sums.items()], "account string, seconds long, value long") \
        .selectExpr("account", "timestamp_seconds(seconds) AS start", "value")
    got = {x.account: tuple(x)[1:] for x in burstable_bill(df, "account", "start", "value", 300).collect()}
    for account in "abcd":
        every = sorted((sums.get((account, w), 0) for w in range(windows)), reverse=True)
        assert got[account] == (windows, sum(every), every[windows // 20])
