"""Compaction, reconciliation and relabelling of what serving stored.  All messages are made up for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moodflow.operators.naive_bayes import SentimentModel
from moodflow.operators.stream_stats import delivery_balance
from moodflow.sources import records as R
from moodflow.streaming import serving as SV
from moodflow.streaming.backfill import relabel_since

T0 = dt.datetime(2014, 11, 11, 10, 59)
KEY = ["shard_id", "seq_no", "line_no"]


def _model(spark, good, bad):
    docs = [(i, "positive", [good]) for i in range(5)] + [(i, "negative", [bad]) for i in range(5, 10)]
    rows = [(1, i, str(i), label, terms) for i, label, terms in docs]
    train = spark.createDataFrame(rows, "file_id long, record_no int, doc_id string, label string, terms array<string>")
    return SentimentModel.fit(train).checkpoint()


def _record(seq, second, *words):
    payload = "\n".join(w if w[:1] in "{ " else f'{{"content": "{w}"}}' for w in words).encode()
    return seq, "ab"[seq % 2], "k", T0 + dt.timedelta(seconds=second), payload


DELIVERIES = [
    [_record(1, 1, "good"), _record(2, 59, "bad", "{bad"), _record(3, 65, "bad")],
    [_record(4, 3700, "good", " ", "good"), _record(2, 59, "bad", "{bad"), _record(5, 2, "good")],
    [_record(6, 62, "good"), _record(7, 200, " "), _record(4, 3700, "good", " ", "good")],
]


@pytest.fixture(scope="module")
def served(spark):
    """Serve the deliveries as three batches; merging runs before the third.

    The tests below go on with the same tables, in their order.
    """
    scratch = tempfile.mkdtemp(prefix="run-")
    source, layout = os.path.join(scratch, "in"), SV.ServingLayout(os.path.join(scratch, "serving"))
    model, tables = _model(spark, "good", "bad"), SV.ServingTables(layout)
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, R.RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"delivery={i}"))
        stream = R.read_records(spark, source, streaming=True)
        query = SV.start_serving(
            stream, model, layout, {"availableNow": True}, console=False, tables=tables, compact_every=2
        )
        SV.run_until_caught_up(query)
    assert tables.finished == 2
    return source, layout, tables


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_compaction_keeps_every_row(spark, served):
    _, layout, tables = served
    stores = {"messages": [*KEY, "ts", "content", "label"], "quarantine": [*KEY, "line"], "panes": ["pane_start", "label", "n"]}
    before = {name: _rows(getattr(tables, name).read(spark), *columns) for name, columns in stores.items()}
    tables.compact(spark)
    assert tables.remove_replaced(spark) > 0
    assert {name: _rows(getattr(tables, name).read(spark), *columns) for name, columns in stores.items()} == before
    assert len(before["messages"]) == 7
    archive = SV.read_messages(spark, layout.messages)
    assert archive.select("file").distinct().count() == archive.select("minute").distinct().count() == 3
    assert tables.compact(spark) == 0


def test_relabelling_corrects_messages_and_counts(spark, served):
    _, layout, tables = served
    since = T0 + dt.timedelta(seconds=64)  # within a minute, a pane and a window
    old = {tuple(r[c] for c in KEY): r for r in SV.read_messages(spark, layout.messages).collect()}
    files = _files(layout.windows)
    new_model = _model(spark, "bad", "good")  # the other way round
    relabel_since(spark, tables, layout, new_model, since, version=1)
    flipped = {"positive": "negative", "negative": "positive"}
    expected = {k: flipped[r.label] if r.ts >= since else r.label for k, r in old.items()}
    assert {tuple(r[c] for c in KEY): r.label for r in SV.read_messages(spark, layout.messages).collect()} == expected

    counts = {}
    for key, r in old.items():
        first = int((r.ts - T0).total_seconds()) // 10 * 10
        for start in range(first - 50, first + 1, 10):
            window = (T0 + dt.timedelta(seconds=start), expected[key])
            counts[window] = counts.get(window, 0) + 1
    got = SV.read_window_counts(spark, layout.windows)
    assert {(r.window_start, r.label): r.n for r in got.collect()} == counts
    earlier = [f for f in files if "window_end_ms=" in f and int(f.split("window_end_ms=")[1].split("/")[0]) <= since.replace(tzinfo=dt.timezone.utc).timestamp() * 1000]
    assert earlier and all(_files(layout.windows)[f] == files[f] for f in earlier)

    relabel_since(spark, tables, layout, new_model, since, version=1)
    again = SV.read_window_counts(spark, layout.windows).collect()
    assert {(r.window_start, r.label): r.n for r in again} == counts


def test_balance_finds_lost_and_repeated_lines(spark, served):
    source, _, tables = served
    records = R.read_records(spark, source)

    def balance():
        rows = delivery_balance(records, tables.messages.read(spark), tables.quarantine.read(spark)).collect()
        return {(r.shard_id, r.hour.hour): tuple(r)[2:] for r in rows}

    good = {("a", 10): (1, 2, 1, 1, 0, 0), ("b", 10): (2, 2, 2, 0, 0, 0), ("b", 11): (2, 1, 1, 0, 0, 0)}
    good |= {("a", 11): (1, 1, 1, 0, 0, 0), ("a", 12): (1, 2, 2, 0, 0, 0)}
    assert balance() == good
    tables.messages.rewrite(spark, 2, lambda rows: rows.where("seq_no != 2"), where=F.col("seq_no") == 2)
    assert balance() == good | {("a", 10): (1, 2, 0, 1, 1, 0)}
    tables.messages.append(tables.quarantine.read(spark).select(*KEY, F.lit("x").alias("minute")), 3)
    assert balance() == good | {("a", 10): (1, 2, 1, 1, 1, 1)}
