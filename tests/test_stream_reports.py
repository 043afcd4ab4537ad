"""Stream reports against plain-Python computations over the same messages."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.plans import common as P
from moodflow.plans import stream_jobs

EPOCH = dt.datetime(1970, 1, 1)


def _sec(ts):
    return int((ts - EPOCH).total_seconds())


def test_ingest_lag(spark, sf_small):
    got = {(r.shard_id, r.seq_no, r.line_no): (r.created, r.lag_seconds) for r in stream_jobs.ingest_lag(spark, sf_small).collect()}
    want = {}
    for m in P.messages(spark, sf_small).collect():
        if None in (m.year, m.month, m.date, m.time):
            continue
        try:
            created = dt.datetime.strptime(f"{m.year} {m.month} {m.date} {m.time}", "%Y %b %d %H:%M:%S")
        except ValueError:
            continue
        want[(m.shard_id, m.seq_no, m.line_no)] = (created, (m.ts - created).total_seconds())
    assert set(got) == set(want)
    for k, (created, lag) in want.items():
        assert got[k][0] == created
        assert abs(got[k][1] - lag) < 1e-6


def test_trending_terms_and_batches(spark, sf_small):
    msgs = P.messages(spark, sf_small).withColumn("terms", analyze(F.col("content"))).collect()
    per_window = defaultdict(Counter)
    batches, records = Counter(), defaultdict(set)
    for m in msgs:
        s = _sec(m.ts) // 10 * 10
        batches[s] += 1
        records[s].add((m.shard_id, m.seq_no))
        for start in range(s - 50, s + 1, 10):
            per_window[start].update(m.terms)
    got = defaultdict(list)
    for r in stream_jobs.trending_terms_per_window(spark, sf_small).collect():
        got[_sec(r.window_start)].append((r.rank, r.term, r.n))
    for start, counts in per_window.items():
        if not counts:
            assert start not in got
            continue
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(t, n) for _, t, n in sorted(got[start])] == want
        assert [rank for rank, _, _ in sorted(got[start])] == list(range(1, len(want) + 1))
    mpb = {_sec(r.batch_start): (r.n, r.records) for r in stream_jobs.messages_per_batch(spark, sf_small).collect()}
    assert mpb == {s: (batches[s], len(records[s])) for s in batches}


def test_ingest_lag_does_not_depend_on_the_session_time_zone(spark, sf_small):
    from moodflow.plans import common as PC

    msgs = PC.messages(spark, sf_small)
    from moodflow.operators.stream_stats import created_moment

    def lags():
        rows = msgs.select(
            "seq_no", "line_no", (F.unix_micros("ts") - F.unix_micros(created_moment(F.col("year"), F.col("month"), F.col("date"), F.col("time")))).alias("lag")
        ).collect()
        return sorted((r.seq_no, r.line_no, r.lag) for r in rows)

    utc = lags()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = lags()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
