"""Sliding-window counts in batch, and the serving stream across restarts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodflow.operators import windows as W
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.plans import common as P
from moodflow.plans import scoring_jobs, stream_jobs
from moodflow.sources import records as R
from moodflow.streaming import serving as SV

T0 = dt.datetime(2014, 11, 11, 0, 0, 0)


def _brute_windows(rows, window=60, slide=10):
    """``{(window_start_seconds, label): n}`` by enumerating every window of every row."""
    out = Counter()
    for sec, label in rows:
        s = (sec // slide) * slide
        for start in range(s - window + slide, s + 1, slide):
            out[(start, label)] += 1
    return out


def _df(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), l) for s, l in rows], "ts timestamp, label string")


def test_sliding_counts_match_enumeration_and_spark_window(spark):
    rows = [(1, "positive"), (9, "positive"), (10, "negative"), (65, "negative"), (300, "positive"), (2, "negative"), (59.5, "positive")]
    got = {
        (int((r.window_start - T0).total_seconds()), r.label): r.n
        for r in W.sliding_label_counts(_df(spark, rows)).collect()
    }
    assert got == _brute_windows([(int(s), l) for s, l in rows])
    spark_window = {
        (int((r.w.start - T0).total_seconds()), r.label): r["count"]
        for r in _df(spark, rows).groupBy(F.window("ts", "60 seconds", "10 seconds").alias("w"), "label").count().collect()
    }
    assert got == spark_window
    assert sum(got.values()) == 6 * len(rows)


def test_rank_and_share(spark):
    rows = [(1, "positive"), (2, "positive"), (3, "negative"), (4, "zeta"), (5, "alpha")]
    counts = W.sliding_label_counts(_df(spark, rows))
    ranked = W.rank_window_counts(counts).where(F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
    assert [(r.label, r.rank) for r in ranked] == [("positive", 1), ("alpha", 2), ("negative", 3), ("zeta", 4)]
    shares = W.window_label_share(counts).groupBy("window_start").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)


def _model(spark):
    docs = [
        ("1", "positive", "good good film"), ("2", "positive", "good film"), ("3", "positive", "good fun"),
        ("4", "positive", "good bad film"), ("5", "negative", "bad film"), ("6", "negative", "bad bad film"),
        ("7", "negative", "bad rare"),
    ]
    rows = [(1, i + 1, d, label, text.split(" ")) for i, (d, label, text) in enumerate(docs)]
    train = spark.createDataFrame(rows, "file_id long, record_no int, doc_id string, label string, terms array<string>")
    return SentimentModel.fit(train).checkpoint()


def _record(shard, seq, sec, *contents):
    payload = "\n".join('{"content": "%s", "year": "2014"}' % c for c in contents).encode()
    return (seq, shard, "k", T0 + dt.timedelta(seconds=sec), payload)


def test_serving_survives_restarts_late_rows_and_copies(spark, scratch):
    model = _model(spark)
    source = os.path.join(scratch, "source")
    layout = SV.ServingLayout(os.path.join(scratch, "serving"))
    deliveries = [
        [_record("a", 1, 1, "good"), _record("b", 2, 9, "good film"), _record("a", 3, 10, "bad")],
        [_record("a", 4, 65, "bad film", "good bad"), _record("b", 2, 9, "good film"), _record("b", 5, 3, "bad")],
        [_record("a", 6, 300, "good"), _record("a", 7, 2, "rare"), _record("a", 4, 65, "bad film", "good bad")],
    ]

    def run():
        stream = R.read_records(spark, source, streaming=True)
        SV.run_until_caught_up(SV.start_serving(stream, model, layout, {"availableNow": True}, console=False))

    for i, batch in enumerate(deliveries):
        df = spark.createDataFrame(batch, R.RECORD_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"delivery={i}"))
        run()
    # Each record once; its messages labelled in batch by the same model.
    unique = {(r[1], r[0]): r for batch in deliveries for r in batch}
    msgs = spark.createDataFrame(list(unique.values()), R.RECORD_SCHEMA)
    expected_msgs = SV.classify_messages(R.parse_content(R.split_records(msgs)), model)
    brute = _brute_windows(
        [(int((r.ts - T0).total_seconds()), r.label) for r in expected_msgs.collect()]
    )
    got = {(int((r.window_start - T0).total_seconds()), r.label): r.n for r in SV.read_window_counts(spark, layout.windows).collect()}
    assert got == brute
    lines = SV.read_window_lines(spark, layout.windows).collect()
    by_window = {}
    for r in lines:
        by_window.setdefault(r.window_end_ms, []).append((r.line_no, r.line))
    for rows in by_window.values():
        counts = [int(line[1:].split(",")[0]) for _, line in sorted(rows)]
        assert counts == sorted(counts, reverse=True)
        assert [n for n, _ in sorted(rows)] == list(range(1, len(rows) + 1))
    archive = SV.read_messages(spark, layout.messages)
    assert archive.count() == expected_msgs.count() == 8
    assert archive.select("shard_id", "seq_no", "line_no").distinct().count() == 8


def test_stream_without_messages_reads_back_empty(spark, scratch):
    model = _model(spark)
    source = os.path.join(scratch, "source")
    layout = SV.ServingLayout(os.path.join(scratch, "serving"))
    bad = [(1, "a", "k", T0, b"{bad"), (2, "a", "k", T0, b"\n\n")]
    spark.createDataFrame(bad, R.RECORD_SCHEMA).write.parquet(os.path.join(source, "delivery=0"))
    stream = R.read_records(spark, source, streaming=True)
    SV.run_until_caught_up(SV.start_serving(stream, model, layout, {"availableNow": True}, console=False))
    assert SV.read_window_counts(spark, layout.windows).count() == 0
    assert SV.read_messages(spark, layout.messages).count() == 0
    assert SV.ServingTables(layout).quarantine.read(spark).count() == 1


def test_archive_minute_is_the_utc_minute_in_any_session_time_zone(spark):
    rows = [(T0 + dt.timedelta(seconds=95),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        text = df.select(SV.utc_minute_text(F.col("ts"), spark)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2014-11-11 00:01:00"


def test_many_small_windows_are_written_by_several_tasks(spark, scratch):
    start = dt.datetime(2014, 11, 11, 10)
    rows = [(start + dt.timedelta(seconds=10 * i), "positive", 1) for i in range(40)]
    ranked = W.rank_window_counts(W.windows_from_panes(spark.createDataFrame(rows, "pane_start timestamp, label string, n bigint"), ["label"]))
    path = os.path.join(scratch, "windows")
    SV.write_window_folders(ranked, path)
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-")]
    assert len(files) == 45
    assert len({name.split("-")[1] for name in files}) > 1


def _stream_table(spark, folder):
    records = [_record("s1", 1, 0, "good good film"), _record("s1", 2, 5, "bad film")]  # made-up messages
    spark.createDataFrame(records, R.RECORD_SCHEMA).write.parquet(P.table_path(folder, "stream_records"))


def test_frequent_terms_take_one_pass_over_the_stream(spark, scratch):
    _stream_table(spark, scratch)
    found = stream_jobs.approx_frequent_terms(spark, scratch, support=0.3)
    assert {tuple(r) for r in found.collect()} == {("good", 2.0), ("film", 2.0)}
    assert not any("stream_records" in f for f in found.inputFiles())


def test_models_are_compared_on_messages_parsed_once(spark, scratch, monkeypatch):
    _stream_table(spark, scratch)
    monkeypatch.setattr(P, "fit_xml_model", lambda *_: _model(spark))
    monkeypatch.setattr(P, "fit_delimited_model", lambda *_: _model(spark))
    flips = scoring_jobs.label_flip_between_models(spark, scratch)
    assert flips.count() == 0
    assert not any("stream_records" in f for f in flips.inputFiles())


def test_model_drift_is_counted_on_messages_parsed_once(spark, scratch, monkeypatch):
    _stream_table(spark, scratch)
    monkeypatch.setattr(P, "fit_xml_model", lambda *_: _model(spark))
    drift = stream_jobs.model_drift_per_window(spark, scratch)
    assert drift.agg({"messages": "sum"}).first()[0] == 12
    assert not any("stream_records" in f for f in drift.inputFiles())


def test_a_stored_model_is_fitted_on_documents_parsed_once(spark, scratch, monkeypatch):
    source, fitted = os.path.join(scratch, "source"), []
    row = (1, 1, "d1", "good film", ["positive"])  # a made-up document
    spark.createDataFrame([row], "file_id bigint, record_no int, doc_id string, body string, labels array<string>").write.parquet(source)
    model = _model(spark)
    monkeypatch.setattr(SentimentModel, "fit", lambda train, label_docs: fitted.extend((train, label_docs)) or model)
    P.stored_model(spark, spark.read.parquet(source), os.path.join(scratch, "bundle"))
    assert [df.count() for df in fitted] == [1, 1]
    assert not any(source in f for df in fitted for f in df.inputFiles())


def test_authors_are_counted_on_statuses_parsed_once(spark, scratch, monkeypatch):
    # A made-up status.
    line = '{"lang": "en", "text": "good", "created_at": "Tue Nov 11 11:11:11 +0000 2014", "user": {"id": 7}}'
    statuses = spark.createDataFrame([(1, dt.datetime(2014, 11, 11, 11), line)], "line_id bigint, received_at timestamp, line string")
    statuses.write.parquet(P.table_path(scratch, "status_lines"))
    monkeypatch.setattr(P, "fit_xml_model", lambda *_: _model(spark))
    counts = scoring_jobs.count_authors_by_opinion(spark, scratch)
    assert sum(r.authors for r in counts.collect()) == 1
    assert not any("status_lines" in f for f in counts.inputFiles())
