"""The whole training and scoring path against a plain-Python computation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.plans import common as P
from moodflow.plans import stream_jobs, training_jobs


@pytest.fixture(scope="module")
def corpus(spark, sf_small):
    docs = P.labelled_documents(spark, sf_small)
    rows = P.training_rows(docs).select("doc_id", "label", "terms").collect()
    labels = {l for r in docs.select("labels").collect() for l in r.labels}
    return rows, labels, SentimentModel.fit(P.training_rows(docs), label_docs=docs)


def _python_model(rows, min_df=4):
    n = len(rows)
    vocab = sorted({t for r in rows for t in r.terms})
    docs_with = defaultdict(set)
    for r in rows:
        for t in set(r.terms):
            docs_with[t].add(r.doc_id)
    df = {t: len(d) for t, d in docs_with.items()}
    idf = {t: n / d for t, d in df.items() if d >= min_df}
    classes = Counter(r.label for r in rows)
    s = defaultdict(float)
    for r in rows:
        kept = [t for t in r.terms if t in idf]
        for t, c in Counter(kept).items():
            s[(r.label, t)] += c / len(kept) * idf[t]
    v, c_count = len(vocab), len(classes)
    prior = {c: math.log(k + 1) - math.log(n + c_count) for c, k in classes.items()}
    total = {c: sum(x for (cc, _), x in s.items() if cc == c) for c in classes}
    lp = {(c, t): math.log(s.get((c, t), 0.0) + 1) - math.log(total[c] + v) for c in classes for t in vocab}
    return vocab, df, idf, prior, lp


def _python_predict(terms, idf, prior, lp):
    kept = [t for t in terms if t in idf]
    scores = {}
    for c in prior:
        scores[c] = prior[c] + sum(k / len(kept) * idf[t] * lp[(c, t)] for t, k in Counter(kept).items())
    best = max(scores.values())
    return min(c for c in scores if scores[c] == best), scores


def test_model_tables_equal_python(corpus):
    rows, labels, model = corpus
    vocab, df, idf, prior, lp = _python_model(rows)
    assert [r.term for r in model.vocabulary.orderBy("term_id").collect()] == vocab
    assert {r.term: r.df for r in model.vocabulary.collect()} == df
    assert {r.term: r.idf for r in model.idf.collect()} == pytest.approx(idf)
    assert {r.label: r.log_prior for r in model.priors.collect()} == pytest.approx(prior)
    assert {(r.label, r.term): r.log_prob for r in model.likelihoods.collect()} == pytest.approx(lp, abs=1e-9)
    assert {r.label: r.label_id for r in model.labels.collect()} == {l: i for i, l in enumerate(sorted(labels))}


def test_predictions_equal_python(spark, sf_small, corpus):
    rows, _, model = corpus
    _, _, idf, prior, lp = _python_model(rows)
    texts = P.delimited_corpus(spark, sf_small).withColumn("terms", analyze(F.col("text"))).select("line_id", "terms")
    got = {r.line_id: r.label for r in model.predict(texts, ["line_id"]).collect()}
    for r in texts.collect():
        want, scores = _python_predict(r.terms, idf, prior, lp)
        top = sorted(scores.values(), reverse=True)
        if len(top) > 1 and abs(top[0] - top[1]) <= 1e-9 * max(1.0, abs(top[0])):
            continue
        assert got[r.line_id] == want


def test_vocabulary_estimate_within_five_percent(spark, sf_small, corpus):
    rows = corpus[0]
    v = len({t for r in rows for t in r.terms})
    est = training_jobs.approx_vocabulary_size(spark, sf_small).first().v_estimate
    assert abs(est - v) <= 0.05 * v


def test_frequent_terms_and_distinct_contents(spark, sf_small):
    msgs = P.messages(spark, sf_small).withColumn("terms", analyze(F.col("content"))).collect()
    counts = Counter(t for m in msgs for t in m.terms)
    total = sum(counts.values())
    got = {r.term: r.est for r in stream_jobs.approx_frequent_terms(spark, sf_small).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.005 * total and abs(e - counts[t]) <= 0.1 * counts[t] for t, e in got.items())
    per_window = defaultdict(list)
    import datetime as dt

    for m in msgs:
        sec = int((m.ts - dt.datetime(1970, 1, 1)).total_seconds()) // 10 * 10
        for s in range(sec - 50, sec + 1, 10):
            per_window[s].append(m.content)
    est = {
        int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()): (r.messages, r.distinct_est)
        for r in stream_jobs.approx_window_distinct_contents(spark, sf_small).collect()
    }
    assert set(est) == set(per_window)
    for s, contents in per_window.items():
        assert est[s][0] == len(contents)
        exact = len(set(contents))
        assert abs(est[s][1] - exact) <= 0.05 * exact
