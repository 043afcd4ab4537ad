"""Records delivered late or twice, and lines parsed exactly as written."""

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from moodflow.functions import json_fields as J
from moodflow.functions import text as X
from moodflow.sources import records as R
from moodflow.streaming import delivery as D
from moodflow.streaming.serving import BatchProcessor, ServingLayout

T0 = dt.datetime(2014, 11, 11, 10, 0, 0)


def _deliver(spark, source, name, rows):
    # Made-up payloads for the test.
    data = [(n, "s1", "k", T0 + dt.timedelta(minutes=m), bytearray(b'{"content": "x"}')) for n, m in rows]
    spark.createDataFrame(data, R.RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))


def test_records_count_once_however_late(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def run():
        stream = R.read_records(spark, os.path.join(source, "*"), streaming=True)
        return sorted(r.seq_no for r in D.write_deliveries(stream, out, R.as_stream_rows).collect())

    _deliver(spark, source, "a", [(1, 200), (2, 201), (2, 201)])
    assert run() == [1, 2]
    _deliver(spark, source, "b", [(3, 10), (1, 200)])  # a first copy and a redelivery, hours late
    assert run() == [1, 2, 3]
    _deliver(spark, source, "c", [(3, 10), (4, 500)])
    assert run() == [1, 2, 3, 4]


def test_replayed_batch_gets_its_records_again(spark, scratch):
    batch = spark.createDataFrame([(1, "s", "k", T0, bytearray(b"x"))], R.RECORD_SCHEMA)
    counts = []
    for batch_id in (0, 0, 1):
        D.for_each_delivery(batch, batch_id, D.key_table(os.path.join(scratch, "seen")), lambda r: counts.append(r.count()))
    assert counts == [1, 1, 0]


def test_console_shows_every_window(spark, capsys, scratch):
    rows = spark.range(1500).select(
        F.timestamp_seconds(F.col("id") * 10).alias("window_start"), F.timestamp_seconds(F.col("id") * 10 + 60).alias("window_end"),
        F.lit("positive").alias("label"), F.col("id").alias("n"), F.lit(1).alias("rank"),
    )
    BatchProcessor(None, ServingLayout(scratch))._preview(rows, 0)
    assert capsys.readouterr().out.count("positive: ") == 1500


@pytest.mark.parametrize("part", ["a1", "_", "a.", "1.", "a"])
def test_tokens_of_any_length(spark, part):
    text = part * (100_000 // len(part)) + " end"
    row = spark.createDataFrame([(text,)], "t string").select(X.tokenize_words(F.col("t")).alias("w")).first()
    assert row.w[-1] == "end"


def test_clean_text_keeps_other_separators(spark):
    df = spark.createDataFrame([("a  ",), (' "a  b" ',)], "t string")
    assert [r[0] for r in df.select(X.clean_text(F.col("t"))).collect()] == ["a  ", "a b"]


@pytest.mark.parametrize(
    ("line", "content"),
    [
        ('{"content":"x"} junk', None), ('{"content":"x"}{"content":"y"}', None), ('{"content":"x"},8', None),
        ('{"content":"x","a":1,"a":2}', "x"), ('{"content":1.50}', "1.50"), ('{"content": 1e5}', "1e5"),
        ('{"content":1.0}', "1.0"), ('{"a":{"content":7},"content":12}', "12"), ('{"content":true}', None),
        ('{"content":"x"},7]junk', None), ('{"content":1.50,"a":{"content":1.5}}', "1.50"), ('{"content":1,"content":2.0}', "2.0"),
        ('{"a":{"content":1}}', None), (' {"content":-0.10e+2 }\t', "-0.10e+2"), ('[{"content":"x"}]', None), ("", None),
        ('{"content":123456789012345678901234567890123456789012345}', "123456789012345678901234567890123456789012345"),
    ],
)
def test_content_of_a_line(spark, line, content):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(line,)], "line string").select(J.parse_envelope(F.col("line")).alias("e")).first()
    assert row.e.content == content


def test_dropped_lines_are_counted(spark):
    lines = spark.createDataFrame(
        [("s", 1, 1, T0, '{"content":"x"}'), ("s", 1, 2, T0, "{bad")], "shard_id string, seq_no long, line_no int, ts timestamp, line string"
    )
    seen = Observation()
    assert R.parse_content(lines, seen).count() == 1
    assert seen.get == {"lines": 2, "dropped_lines": 1}


def test_lines_of_other_separators_are_kept(spark):
    data = " \n \t\n\u0085".encode()
    df = spark.createDataFrame([(1, "s", "k", T0, bytearray(data))], R.RECORD_SCHEMA)
    assert [r.line_no for r in R.split_records(df).collect()] == [1, 3]


def test_each_line_is_parsed_once_for_all_fields_and_filters(spark):
    line = '{"content": "x", "year": "2014"}'  # made up for the test
    lines = spark.createDataFrame([("s1", 1, 1, T0, line)], "shard_id string, seq_no bigint, line_no int, ts timestamp, line string")
    messages = R.parse_envelopes(lines).where("content is not null").drop("line")
    assert [(r.content, r.year) for r in messages.collect()] == [("x", "2014")]
    plan = messages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat([") == 1
