"""Hand cases for decoders, tokens, windows, late rows, enrichment and stores.

All rows below are made up for the tests.
"""

import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from streamtally.operators import decode as dec
from streamtally.operators import traffic as tr
from streamtally.operators import visits as vi
from streamtally.operators import words as wd
from streamtally.operators.records import dedupe_resent_payloads, offset_gaps

ENV = "partition int, offset bigint, arrival_ts timestamp, value string"


def ts(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def envelope(spark, values, arrivals=None, partition=0):
    arrivals = arrivals or [1000 * (i + 1) for i in range(len(values))]
    rows = [(partition, i, ts(a), v) for i, (v, a) in enumerate(zip(values, arrivals))]
    return spark.createDataFrame(rows, ENV)


def metric(isp, business, value, stamp="2024-01-01 00:00:01"):
    labels = {"business": business}
    if isp is not None:
        labels["isp"] = isp
    import json
    return json.dumps({"labels": labels, "name": "net_bytes", "timestamp": stamp, "value": value})


def test_traffic_windows_first_isp_and_pairs(spark):
    values = [metric("west", "video", "100"), metric("east", "video", 50), metric("east", "web", 7),
              None, metric("west", "video", 1), metric("east", "video", 5)]
    log = envelope(spark, values, [1000, 2000, 3000, 4000, 9999, 10000])
    samples = tr.traffic_samples(log)
    by_business = {(r.window_start.timestamp() * 1000, r.isp, r.business, r.value)
                   for r in tr.traffic_by_business(samples).collect()}
    assert by_business == {(0, "west", "video", 151), (0, "east", "web", 7), (10000, "east", "video", 5)}
    pairs = {(r.window_start.timestamp() * 1000, r.isp, r.business, r.value)
             for r in tr.traffic_by_isp_business(samples).collect()}
    assert pairs == {(0, "west", "video", 101), (0, "east", "video", 50), (0, "east", "web", 7),
                     (10000, "east", "video", 5)}
    records = {(r.key, r.value) for r in tr.to_kv_records(tr.traffic_by_isp_business(samples)).collect()}
    assert ("west-video:10000", "101") in records


def test_null_isp_key_prints_null(spark):
    log = envelope(spark, [metric(None, "video", 3)])
    out = tr.to_kv_records(tr.traffic_by_isp_business(tr.traffic_samples(log))).collect()
    assert [(r.key, r.value) for r in out] == [("null-video:10000", "3")]


@pytest.mark.parametrize("text, reason", [
    (None, "absent"), ("", "absent"), ("null", "absent"),
    ("{bad", "malformed"), ("[1]", "malformed"), ("plain text", "malformed"),
    ('{"name":"x","timestamp":"2024-01-01 00:00:01","value":1}', "no_labels"),
    ('{"labels":"x","timestamp":"2024-01-01 00:00:01","value":1}', "no_labels"),
    ('{"labels":{},"timestamp":"yesterday","value":1}', "bad_timestamp"),
    ('{"labels":{},"timestamp":1704067201000,"value":1}', "bad_timestamp"),
    ('{"labels":{},"value":1}', "bad_timestamp"),
    ('{"labels":{},"timestamp":"2024-01-01 00:00:01","value":"NaN"}', "bad_value"),
    ('{"labels":{},"timestamp":"2024-01-01 00:00:01","Value":5}', "bad_value"),
    ('{"labels":{},"timestamp":"2024-01-01 00:00:01","value":99999999999999999999}', "bad_value"),
])
def test_quarantine_reasons(spark, text, reason):
    out = dec.quarantine_metrics(envelope(spark, [text])).collect()
    assert [r.reason for r in out] == [reason]


@pytest.mark.parametrize("raw, expected", [
    ('"12.7"', 12), ('"5e3"', 5000), ("-3.5", -3), ('"1099511627777"', 1099511627777),
    ("9007199254740993", 9007199254740993), ('"42"', 42),
])
def test_value_coercion(spark, raw, expected):
    text = '{"labels":{"isp":"a"},"timestamp":"2024-01-01T00:00:01Z","value":%s}' % raw
    out = dec.decode_traffic(envelope(spark, [text])).collect()
    assert [r.value for r in out] == [expected]


def test_timestamps_are_utc_and_iso_zones_honoured(spark):
    texts = ['{"labels":{},"timestamp":"2024-01-01 00:00:01","value":1}',
             '{"labels":{},"timestamp":"2024-01-01T00:00:01Z","value":1}',
             '{"labels":{},"timestamp":"2024-01-01T01:00:01+01:00","value":1}']
    out = dec.event_time_from_text(envelope(spark, texts + [None, "{bad"])).orderBy("offset").collect()
    assert [r.event_ms for r in out] == [1704067201000] * 3 + [0, None]


def test_strict_decode_raises_on_bad_but_not_on_absent(spark):
    ok = envelope(spark, [metric("a", "b", 1), None, "null", ""])
    assert dec.decode_traffic(ok, on_error="fail").count() == 1
    bad = envelope(spark, [metric("a", "b", 1), "{bad"])
    with pytest.raises(Exception, match="bad metric message"):
        dec.decode_traffic(bad, on_error="fail").collect()


def test_visit_decoding_and_millis(spark):
    texts = ['{"timeLong":1000,"name":"u1"}', '{"timeLong":"1500","name":"u2"}', '{"name":"u3"}',
             '{"timeLong":null}', "{}", "{bad", None, "null", "[1]"]
    log = envelope(spark, texts)
    decoded = dec.decode_visits(log).orderBy("offset").collect()
    assert [(r.timeLong, r.name) for r in decoded] == [(1000, "u1"), (1500, "u2"), (0, "u3"), (0, None), (0, None)]
    millis = [r.event_ms for r in dec.event_time_from_millis(log).orderBy("offset").collect()]
    assert millis == [1000, 1500, 0, 0, 0, None, 0, 0, None]


def test_late_rule_per_record_watermark(spark):
    times = [1000, 500, 1999, 1999, 5000, 1500, 4500, 20000]
    names = ["u1", "u1", "u2", "u2", "u1", "u1", "u1", "u3"]
    rows = [(0, i, ts(0), t, n) for i, (t, n) in enumerate(zip(times, names))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, event_ms bigint, name string")
    kept = vi.drop_late_events(df, "2 seconds", chunk=2).orderBy("offset")
    assert [r.offset for r in kept.collect()] == [0, 1, 2, 4, 6, 7]
    counts = vi.visits_per_user(kept.withColumn("event_ts", F.timestamp_millis("event_ms")))
    got = {(int(r.window_start.timestamp() * 1000), r.name, r["count"]) for r in counts.collect()}
    assert got == {(0, "u1", 2), (0, "u2", 1), (4000, "u1", 2), (20000, "u3", 1)}


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_late_rule_does_not_depend_on_chunking(spark, chunk):
    import random
    rnd = random.Random(chunk)
    rows = [(p, o, ts(0), rnd.randrange(0, 20000), "u") for p in range(2) for o in range(40)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, event_ms bigint, name string")
    got = {(r.partition, r.offset) for r in vi.drop_late_events(df, "2 seconds", chunk=chunk).collect()}
    expected = set()
    for p in range(2):
        best = None
        for (pp, o, _, t, _) in rows:
            if pp != p:
                continue
            end = t - t % 2000 + 2000
            if best is None or end - 1 > best:
                expected.add((p, o))
            best = t if best is None else max(best, t)
    assert got == expected


@pytest.mark.parametrize("line, sep, tokens", [
    ("a,b,a", ",", ["a", "b", "a"]), ("a,,b,,", ",", ["a", "", "b"]), (",a", ",", ["", "a"]),
    ("", ",", [""]), (",,", ",", []), ("A, a", ",", ["A", " a"]),
    ("a  b ", " ", ["a", "", "b"]), ("   ", " ", []), ("x\ty z", " ", ["x\ty", "z"]),
    ("straße ДОМ 北风", " ", ["straße", "ДОМ", "北风"]),
])
def test_tokens_follow_java_split(spark, line, sep, tokens):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, value string")
    out = wd.tokenize(df, sep, with_position=True).orderBy("pos").collect()
    assert [r.word for r in out] == tokens
    assert [r.pos for r in out] == list(range(1, len(tokens) + 1))


def test_word_windows_tumbling_and_sliding(spark):
    df = spark.createDataFrame([(ts(2000), "a b a"), (ts(3000), "a")], "arrival_ts timestamp, value string")
    tumbling = {(int(r.window_start.timestamp() * 1000), r.word, r["count"])
                for r in wd.word_count_tumbling(df, "1 second").collect()}
    assert tumbling == {(2000, "a", 2), (2000, "b", 1), (3000, "a", 1)}
    df2 = spark.createDataFrame([(ts(2000), "a,b,a"), (ts(3000), "a")], "arrival_ts timestamp, value string")
    sliding = {(int(r.window_start.timestamp() * 1000), r.word, r["count"])
               for r in wd.word_count_sliding(df2).collect()}
    assert sliding == {(1000, "a", 2), (1000, "b", 1), (2000, "a", 3), (2000, "b", 1), (3000, "a", 1)}


def test_resent_payloads_keep_first_offset(spark):
    log = spark.createDataFrame([(0, 1, ts(0), "x"), (0, 2, ts(0), "x"), (1, 3, ts(0), "x"), (0, 4, ts(0), None),
                                 (0, 5, ts(0), None), (0, 1, ts(0), "x")], ENV)
    got = sorted((r.partition, r.offset) for r in dedupe_resent_payloads(log).collect())
    assert got == [(0, 1), (0, 4), (0, 5), (1, 3)]


@pytest.mark.parametrize("chunk", [2, 4, 1 << 20])
def test_offset_gaps_across_chunks(spark, chunk):
    offsets = [0, 1, 2, 5, 6, 10, 11, 11, 20]
    log = spark.createDataFrame([(0, o, ts(0), "v") for o in offsets], ENV)
    got = sorted((r.after_offset, r.next_offset, r.missing) for r in offset_gaps(log, chunk).collect())
    assert got == [(2, 5, 2), (6, 10, 3), (11, 20, 8)]


def test_only_one_whole_object_is_a_message(spark):
    # Made-up messages.
    rows = [('{"timeLong":5,"name":"a"}', True), ('{"timeLong":5,"name":"a"} x', False), ('{"timeLong":5}{"timeLong":6}', False),
            ('{"timeLong":5},{"timeLong":6}', False), ("{'timeLong':5}", False), (' {"timeLong":5} \n', True), ("{bad", False)]
    from streamtally.operators.decode import with_message
    out = with_message(spark.createDataFrame(rows, "value string, good boolean"), ["timeLong", "name"]).collect()
    assert [(r["value"], r["_obj"]) for r in out] == rows


def test_short_iso_times_and_far_times(spark):
    from streamtally.functions.coerce import millis_timestamp, utc_timestamp
    texts = ["2024-01-01T00:00Z", "2024-01-01T01:00:00+01", "2024-01-01 00:00:00", "2024-01-01", "2024-01-01T00:00Z x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(utc_timestamp(F.col("t")).cast("long")).collect()]
    assert got == [1704067200] * 3 + [None] * 2
    far = spark.createDataFrame([(1767225600000000000,), (5000,)], "ms long").select(F.unix_seconds(millis_timestamp(F.col("ms")))).collect()
    assert [r[0] for r in far] == [253402300799, 5]


def test_trailing_carriage_return_is_a_token(spark):
    from streamtally.functions.text import split_tokens
    assert spark.createDataFrame([("a \r",)], "line string").select(split_tokens(F.col("line"), " ")).first()[0] == ["a", "\r"]


def test_labels_given_as_text_are_not_an_object(spark):
    """Made-up messages: labels must be an object, not a text that holds one."""
    from streamtally.operators.decode import decode_raw_metrics, decode_traffic, quarantine_metrics
    from streamtally.schemas import ENVELOPE

    rest = '"name":"n","timestamp":"2026-03-02 00:00:00","value":1}'
    messages = ['{"labels":{"isp":"w"},' + rest, '{"labels":"{\\"isp\\":\\"w\\"}",' + rest, '{"labels":["isp"],' + rest, '{"labels":{"isp":5},' + rest,
                '{"labels":{},' + rest + ' {}', '{"labels":{},' + rest + ' x', '[' + '{"labels":{},' + rest + ']']
    log = spark.createDataFrame([(0, i, None, m) for i, m in enumerate(messages)], ENVELOPE)
    assert [(r.offset, r.labels.isp) for r in decode_traffic(log).collect()] == [(0, "w"), (3, "5")]
    assert {r.offset: r.reason for r in quarantine_metrics(log).collect()} == {1: "no_labels", 2: "no_labels", 4: "malformed", 5: "malformed", 6: "malformed"}
    assert {r.offset: r.labels and r.labels.isp for r in decode_raw_metrics(log).collect()} == {0: "w", 1: None, 2: None, 3: "5"}
    assert {r.name for r in decode_raw_metrics(log).collect()} == {"n"}
