"""Jobs with logic of their own, against plain Python over the small tables or made-up rows."""

import datetime as dt
import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators.features import keep_known_terms
from moodflow.operators.stream_stats import shard_splits, term_pulls
from moodflow.plans import common as P
from moodflow.plans import corpus_jobs, merge_jobs, serving_jobs, stream_jobs, training_jobs

T0 = dt.datetime(2014, 11, 11, 10)


@pytest.fixture(scope="module")
def training(spark, data_root):
    """Training rows of the small XML corpus: ``(file_id, record_no), doc_id, label, body, terms``."""
    folder = os.path.join(data_root, "sf0.001")
    rows = P.xml_training_rows(spark, folder, keep_split=True).collect()
    return [((r.file_id, r.record_no), r.doc_id, r.label, r.body, r.terms, r.split) for r in rows]


def _persisted(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_vocabulary_jobs(spark, sf_small, training):
    ids = defaultdict(set)
    for _, doc_id, _, _, terms, _ in training:
        for term in terms:
            ids[term].add(doc_id)
    before = _persisted(spark)
    vocabulary = {r.term: r.term_id for r in training_jobs.build_vocabulary(spark, sf_small).collect()}
    assert vocabulary == {term: i for i, term in enumerate(sorted(ids))}
    pruned = {(r.term, r.term_id, r.df) for r in training_jobs.pruned_terms(spark, sf_small).collect()}
    assert pruned == {(t, vocabulary[t], len(d)) for t, d in ids.items() if len(d) < 4}
    assert _persisted(spark) == before

    empty = {(r.file_id, r.record_no) for r in training_jobs.zero_vector_documents(spark, sf_small).collect()}
    assert empty == {key for key, _, _, _, terms, _ in training if not any(len(ids[t]) >= 4 for t in terms)}

    model = training_jobs.fit_model(spark, sf_small).collect()
    labels = Counter(row[2] for row in training)
    assert {r.term: r.df for r in model} == {t: len(d) for t, d in ids.items()}
    assert all(r.idf == (len(training) / r.df if r.df >= 4 else None) for r in model)
    for label in labels:
        assert math.isclose(sum(math.exp(r[f"log_prob_{label}"]) for r in model), 1)
        prior = math.log(labels[label] + 1) - math.log(len(training) + 2)
        assert {round(r[f"log_prior_{label}"], 12) for r in model} == {round(prior, 12)}


def test_evaluations_cover_their_rows(spark, sf_small, training):
    before = _persisted(spark)
    confusion = defaultdict(int)
    for r in training_jobs.holdout_evaluation(spark, sf_small).collect():
        confusion[r.actual] += r.n
    assert confusion == Counter(label for _, _, label, _, _, split in training if split == "TEST")
    folds = {r.fold: (r.test_rows, r.correct) for r in training_jobs.cross_validated_accuracy(spark, sf_small, 2).collect()}
    total = folds.pop(-1)
    assert total == tuple(map(sum, zip(*folds.values()))) and total[0] == len(training)
    assert total[1] > len(training) / 2
    assert _persisted(spark) == before


def test_corpus_reports(spark, sf_small, training):
    balance = {(r.label, r.split): (r.n, r.empty_bodies) for r in corpus_jobs.label_balance(spark, sf_small).collect()}
    groups = defaultdict(list)
    ids = defaultdict(list)
    for _, doc_id, label, body, _, split in training:
        groups[label, split].append(body)
        ids[doc_id].append(body)
    assert balance == {k: (len(b), b.count("")) for k, b in groups.items()}
    repeated = {r.doc_id: (r.rows, r.bodies) for r in corpus_jobs.duplicate_document_ids(spark, sf_small).collect()}
    assert repeated == {k: (len(b), len(set(b))) for k, b in ids.items() if len(b) > 1}


def test_malformed_records_are_set_aside_in_the_same_pass(spark, sf_small):
    documents = corpus_jobs.scan_xml_corpus(spark, sf_small)
    aside = spark.read.parquet(documents.inputFiles()[0].split("/malformed=")[0]).where("malformed = 'true'")
    key = ["file_id", "record_no"]
    expected = {tuple(r) for r in corpus_jobs.xml_quarantine(spark, sf_small).collect()}
    assert expected and {tuple(r) for r in aside.select(*key, "raw").collect()} == expected
    assert documents.join(aside, key, "left_semi").count() == 0
    assert documents.count() == P.xml_documents(spark, sf_small).count()


def test_merged_shard_streams_keep_every_record(spark, sf_small):
    got = stream_jobs.union_streams(spark, sf_small)
    records = spark.read.parquet(P.table_path(sf_small, "stream_records"))
    expected = records.select("shard_id", "seq_no", "arrival_ts", "data").distinct()
    assert got.columns == ["shard", "seq_no", "ts", "data"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_known_terms_keep_order_and_repeats(spark):
    # Made-up messages.
    rows = spark.createDataFrame([(1, "good films, good day"), (2, "zzz"), (3, "")], "id long, text string")
    messages = rows.withColumn("terms", analyze(F.col("text")))
    idf = spark.createDataFrame([("good", 1.0), ("film", 2.0)], "term string, idf double")
    got = {r.id: r.terms for r in keep_known_terms(messages, idf, ["id"]).collect()}
    assert got == {1: ["good", "film", "good"], 2: [], 3: []}


def test_shares_by_shard_and_hashtag(spark, monkeypatch):
    # Made-up messages and keys.
    rows = [
        ("s1", 1, 0, "#Love #love a#b #10 #", "p"), ("s1", 1, 5, "#LOVE", "n"), ("s1", 2, 3599, "#É1_", "p"),
        ("s2", 3, 60, "no tag", "p"), ("s1", 4, 3600, "##b", "n"),
    ]
    archive = spark.createDataFrame(
        [(s, i, T0 + dt.timedelta(seconds=t), c, label) for s, i, t, c, label in rows],
        "shard_id string, seq_no long, ts timestamp, content string, label string",
    )
    keys = spark.createDataFrame([("s1", 1, "one"), ("s1", 2, "k"), ("s2", 3, "one"), ("s1", 4, "k")], "shard_id string, seq_no long, partition_key string")
    monkeypatch.setattr(serving_jobs, "_archive", lambda *_: archive)
    monkeypatch.setattr(P, "records", lambda *_: keys)
    tags = {(r.hour.hour, r.hashtag, r.label): (r.n, r.total, r.share) for r in serving_jobs.sentiment_by_hashtag(spark, "").collect()}
    assert tags == {
        (10, "love", "p"): (1, 2, 0.5), (10, "love", "n"): (1, 2, 0.5), (10, "b", "p"): (1, 1, 1.0),
        (10, "é1_", "p"): (1, 1, 1.0), (11, "b", "n"): (1, 1, 1.0),
    }
    shares = {(r.shard_id, r.hour.hour, r.label): tuple(r)[3:] for r in serving_jobs.label_share_by_shard(spark, "").collect()}
    assert shares == {
        ("s1", 10, "p"): (2, 3, 2 / 3, 0.75, 2 / 3), ("s1", 10, "n"): (1, 3, 1 / 3, 0.25, 2 / 3),
        ("s2", 10, "p"): (1, 1, 1.0, 0.75, 1.0), ("s1", 11, "n"): (1, 1, 1.0, 1.0, 1.0),
    }


def test_reports_on_the_archive(spark, monkeypatch):
    # Made-up messages.
    rows = [(T0 + dt.timedelta(seconds=s), label, "2014", "Nov", "11", f"09:5{s % 3}:00") for s, label in [(1, "p"), (9, "p"), (10, "n"), (25, "p"), (27, "n")]]
    archive = spark.createDataFrame(rows, "ts timestamp, label string, year string, month string, date string, time string")
    monkeypatch.setattr(serving_jobs, "_archive", lambda *_: archive)
    totals = {r.label: (r.n, r.share) for r in serving_jobs.stream_label_totals(spark, "").collect()}
    assert totals == {"p": (3, 0.6), "n": (2, 0.4)}
    batches = {(r.batch_start, r.label): r.n for r in serving_jobs.batch_label_counts(spark, "").collect()}
    assert batches == Counter((ts.replace(second=ts.second // 10 * 10), label) for ts, label, *_ in rows)
    minutes = {(r.minute, r.label): r.n for r in serving_jobs.sentiment_by_created_minute(spark, "").collect()}
    assert minutes == Counter((time[:5], label) for _, label, *_, time in rows)


def test_contradictory_texts_are_set_aside(spark):
    # Made-up texts.
    xml = [("good  day", "positive"), ("good day ", "positive"), ("odd", "positive"), ("odd", "negative"), ("", "negative"), ("Day", "positive")]
    delimited = [('"good" day', "positive"), ("odd", "negative"), ("new", "negative"), ("day", "negative")]
    frames = [spark.createDataFrame(rows, "body string, label string") for rows in (xml, delimited)]
    kept, aside = merge_jobs.merged_texts(*frames)
    assert {tuple(r) for r in kept.collect()} == {
        ("good day", "positive", 2, 1), ("", "negative", 1, 0), ("Day", "positive", 1, 0), ("new", "negative", 0, 1), ("day", "negative", 0, 1),
    }
    assert {tuple(r) for r in aside.collect()} == {("odd", "positive", 1), ("odd", "negative", 2)}


def test_best_split_of_each_shard(spark):
    rng = random.Random(1)
    size = 2**128 // 4
    shards = [(f"s{i}", i * size, (i + 1) * size - 1) for i in range(4)][:3]  # the last one is closed
    keys = [f"k{int(rng.expovariate(0.02))}" for _ in range(900)] + ["hot"] * 300
    hashed = defaultdict(Counter)
    for key in keys:
        h = int(hashlib.md5(key.encode()).hexdigest(), 16)
        for shard, low, high in shards:
            if low <= h <= high:
                hashed[shard][h] += 1
    single = next(k for k in map(str, range(99)) if shards[0][1] <= int(hashlib.md5(k.encode()).hexdigest(), 16) <= shards[0][2])
    for rows, counts in ((keys, hashed), ([single] * 5, {"s0": Counter({0: 5})}), ([], {})):
        got = {r.shard_id: tuple(r)[1:] for r in shard_splits(spark.createDataFrame([(k,) for k in rows], "partition_key string"), shards).collect()}
        everything = sum(c.total() for c in counts.values())
        for shard, _, _ in shards:
            c = counts.get(shard, Counter())
            parts = [(max(below := sum(n for g, n in c.items() if g < h), c.total() - below), h) for h in sorted(c)[1:]]
            part, at = min(parts, default=(c.total(), None))
            assert got[shard] == (c.total(), c.total() / everything if everything else 0, at and str(at), part)


def test_pulls_of_terms(spark):
    # Made-up messages: period, label and terms.
    rows = [(0, "positive", "a a b"), (0, "negative", "b"), (0, "positive", "b"), (1, "negative", "a"), (1, "positive", ""), (3, "positive", "c")]
    messages = spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=600 * p + 599), label, terms.split()) for p, label, terms in rows], "ts timestamp, label string, terms array<string>"
    )
    got = {((r.period_start - T0).seconds // 600, r.term): tuple(r)[2:] for r in term_pulls(messages, "positive").collect()}
    assert got == {
        (0, "a"): (1, 1, 0.5, None), (0, "b"): (3, 2, None, None), (1, "a"): (1, 0, -1.0, 0.5),
        (1, "b"): (0, 0, 0.0, None), (3, "c"): (1, 1, None, None),
    }
