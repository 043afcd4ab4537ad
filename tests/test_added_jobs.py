"""Checks of the added model-monitoring jobs against direct computations."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.plans import common as P
from moodflow.plans import scoring_jobs, stream_jobs

EPOCH = dt.datetime(1970, 1, 1)


def test_model_drift_per_window_matches_enumeration(spark, sf_small):
    model = P.fit_xml_model(spark, sf_small)
    kept = {r.term for r in model.idf.collect()}
    msgs = P.messages(spark, sf_small).withColumn("terms", analyze(F.col("content"))).select("ts", "terms").collect()
    total, unknown = Counter(), Counter()
    for m in msgs:
        sec = int((m.ts - EPOCH).total_seconds()) // 10 * 10
        is_unknown = not any(t in kept for t in m.terms)
        for start in range(sec - 50, sec + 1, 10):
            total[start] += 1
            unknown[start] += int(is_unknown)
    got = {
        int((r.window_start - EPOCH).total_seconds()): (r.messages, r.unknown_messages, r.unknown_share)
        for r in stream_jobs.model_drift_per_window(spark, sf_small).collect()
    }
    assert got == {s: (total[s], unknown[s], unknown[s] / total[s]) for s in total}


def test_label_flips_are_messages_with_different_labels(spark, sf_small):
    flips = scoring_jobs.label_flip_between_models(spark, sf_small).collect()
    keys = {(r.shard_id, r.seq_no, r.line_no) for r in P.messages(spark, sf_small).collect()}
    assert all(r.xml_label != r.delimited_label for r in flips)
    assert {(r.shard_id, r.seq_no, r.line_no) for r in flips} <= keys
    assert len(flips) == len({(r.shard_id, r.seq_no, r.line_no) for r in flips})


def test_unknown_terms_per_window_matches_enumeration(spark, sf_small):
    model = P.fit_xml_model(spark, sf_small)
    kept = {r.term for r in model.idf.collect()}
    msgs = P.messages(spark, sf_small).withColumn("terms", analyze(F.col("content"))).select("ts", "terms").collect()
    per_window = {}
    for m in msgs:
        sec = int((m.ts - EPOCH).total_seconds()) // 10 * 10
        for start in range(sec - 50, sec + 1, 10):
            per_window.setdefault(start, Counter()).update(t for t in m.terms if t not in kept)
    got = {}
    for r in stream_jobs.unknown_terms_per_window(spark, sf_small).collect():
        got.setdefault(int((r.window_start - EPOCH).total_seconds()), []).append((r.rank, r.term, r.n))
    want = {
        s: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10] for s, c in per_window.items() if c
    }
    assert {s: [(t, n) for _, t, n in sorted(v)] for s, v in got.items()} == want
