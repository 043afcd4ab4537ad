"""Status parsing, envelopes and stream record splitting."""

import json

from pyspark.sql import functions as F

from moodflow.functions import json_fields as J
from moodflow.sources import records as R
from moodflow.sources import statuses as S

# Made-up status lines for the test.
STATUS_LINES = [
    '{"id": 1, "lang": "en", "text": "good\\nfilm", "created_at": "Tue Nov 11 11:11:11 +0000 2014"}',
    '{"id": 2, "lang": "de", "text": "gut", "created_at": "Tue Nov 11 11:11:12 +0000 2014"}',
    '{"id": 3, "lang": "en", "text": null, "created_at": "Tue Nov 11 11:11:13 +0000 2014"}',
    '{"id": 4, "lang": "en", "text": "short date", "created_at": "Tue Nov 11"}',
    '{"delete": {"status": {"id": 5}}}',
    "not json",
    '{"id": 7, "lang": "EN", "text": "x", "created_at": "Tue Nov 11 11:11:11 +0000 2014"}',
    '{"id": 8, "lang": "en", "text": 5, "created_at": "Tue Nov 11 11:11:11 +0000 2014"}',
    '{"id": 9, "lang": "en", "text": "q\\"uote \\\\ back\\r\\n\\u2728", "created_at": "Tue Nov 11 11:11:11 +0000 2014"}',
    "",
    "[1, 2]",
]


def _lines(spark):
    return spark.createDataFrame(
        [(i, l) for i, l in enumerate(STATUS_LINES)], "line_id long, line string"
    )


def test_scan_and_reasons(spark):
    scanned = {r.line_id: (r.lang, r.text, r.created_at) for r in S.scan_statuses(_lines(spark)).collect()}
    assert set(scanned) == {0, 1, 2, 3, 4, 6, 7, 8}
    assert scanned[4] == (None, None, None)
    assert scanned[7][1] is None  # a number is not a string
    reasons = {r.line_id: r.reason for r in S.with_outcome(_lines(spark)).collect()}
    assert reasons == {
        0: "accepted", 1: "not_english", 2: "no_text", 3: "bad_created_at", 4: "not_english",
        5: "not_json", 6: "not_english", 7: "no_text", 8: "accepted", 9: "not_json", 10: "not_json",
    }


def test_ingest_envelopes_round_trip(spark):
    env = {r.line_id: r for r in S.ingest(_lines(spark)).collect()}
    assert set(env) == {0, 8}
    assert (env[0].content, env[0].year, env[0].month, env[0].date, env[0].time) == ("goodfilm", "2014", "Nov", "11", "11:11:11")
    for r in env.values():
        assert "\n" not in r.envelope
        parsed = json.loads(r.envelope)
        assert parsed == {"content": r.content, "year": r.year, "month": r.month, "date": r.date, "time": r.time}
    assert env[8].content == 'q"uote \\ back\r✨'


def test_split_created_at(spark):
    df = spark.createDataFrame([("Tue Nov 11 11:11:11 +0000 2014",), ("Tue Nov 11",), ("a  b c d e f",)], "c string")
    parts = [tuple(r[0]) for r in df.select(J.split_created_at(F.col("c"))).collect()]
    assert parts == [("2014", "Nov", "11", "11:11:11"), (None, None, None, None), ("e", "", "b", "c")]


def _records(spark, payloads):
    rows = [("s1", i, "k", None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "shard_id string, seq_no long, partition_key string, arrival_ts timestamp, data binary")


def test_split_and_parse_records(spark):
    payloads = [
        b'{"content":"good","year":"2014"}',
        b'{"content":"good"}\n{"content":"bad"}\n',
        b'{"content":""}',
        b"{}",
        b"{bad",
        b'\n  \n{"content": 123, "x": {"y": 1}}',
        b'{"content": null}',
        b'{"content": "caf\xe9"}',
        b'{"content": true}',
    ]
    lines = R.split_records(_records(spark, payloads))
    got = sorted((r.seq_no, r.line_no, r.line) for r in lines.collect())
    assert [(s, n) for s, n, _ in got] == [(0, 1), (1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (5, 3), (6, 1), (7, 1), (8, 1)]
    msgs = {(r.seq_no, r.line_no): r.content for r in R.parse_content(lines).collect()}
    assert msgs == {(0, 1): "good", (1, 1): "good", (1, 2): "bad", (2, 1): "", (5, 3): "123", (7, 1): "caf�"}
    bad = sorted((r.seq_no, r.line_no) for r in R.quarantined_lines(lines).collect())
    assert bad == [(3, 1), (4, 1), (6, 1), (8, 1)]


def test_copies_counted_once_and_equal_payloads_kept(spark):
    rows = [("s1", 1, "k", None, b"x"), ("s1", 1, "k", None, b"x"), ("s2", 1, "k", None, b"x"), ("s1", 2, "k", None, b"x")]
    df = spark.createDataFrame(rows, "shard_id string, seq_no long, partition_key string, arrival_ts timestamp, data binary")
    assert R.delivered_once(df).count() == 3


def test_shard_for_key_uses_md5_ranges(spark):
    import hashlib

    h = int(hashlib.md5(b"one").hexdigest(), 16)
    shards = [("low", 0, h - 1), ("hit", h, h), ("high", h + 1, 2**128 - 1)]
    df = spark.createDataFrame([("one",), ("two",)], "k string")
    got = [r[0] for r in df.select(R.shard_for_key(F.col("k"), shards)).collect()]
    expected_two = "low" if int(hashlib.md5(b"two").hexdigest(), 16) < h else "high"
    assert got == ["hit", expected_two]


def test_kafka_shaped_rows_map_to_records_and_back(spark):
    import datetime as dt

    rows = [(b"one", b'{"content": "x"}', "statuses", 3, 42, dt.datetime(2014, 11, 11, 10, 0, 0))]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    recs = R.records_from_kafka(kafka)
    assert recs.columns == [f.name for f in R.RECORD_SCHEMA.fields]
    r = recs.first()
    assert (r.seq_no, r.shard_id, r.partition_key, bytes(r.data)) == (42, "statuses-3", "one", b'{"content": "x"}')
    back = R.records_to_kafka(recs).first()
    assert (back.key, bytes(back.value)) == ("one", b'{"content": "x"}')
