"""TF-IDF weights and Naive Bayes on the worked seven-document corpus."""

import math
import re

import pytest
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators import features as feat
from moodflow.operators.naive_bayes import SentimentModel, train_naive_bayes

DOCS = [
    ("1", "positive", "good good film"),
    ("2", "positive", "good film"),
    ("3", "positive", "good fun"),
    ("4", "positive", "good bad film"),
    ("5", "negative", "bad film"),
    ("6", "negative", "bad bad film"),
    ("7", "negative", "bad rare"),
]
KEY = ["file_id", "record_no"]


def _train(spark, docs=DOCS):
    rows = [(1, i + 1, d, label, text.split(" ") if text else []) for i, (d, label, text) in enumerate(docs)]
    return spark.createDataFrame(rows, "file_id long, record_no int, doc_id string, label string, terms array<string>")


def _texts(spark, texts):
    rows = [(i, t.split(" ") if t else []) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "k int, terms array<string>")


@pytest.fixture(scope="module")
def model(spark):
    return SentimentModel.fit(_train(spark))


def test_vocabulary_idf_and_priors(model):
    vocab = {r.term: (r.term_id, r.df) for r in model.vocabulary.collect()}
    assert vocab == {"bad": (0, 4), "film": (1, 5), "fun": (2, 1), "good": (3, 4), "rare": (4, 1)}
    idf = {r.term: r.idf for r in model.idf.collect()}
    assert idf == pytest.approx({"bad": 1.75, "film": 1.4, "good": 1.75})
    priors = {r.label: r.log_prior for r in model.priors.collect()}
    assert priors["negative"] == pytest.approx(math.log(4 / 9))
    assert priors["positive"] == pytest.approx(math.log(5 / 9))


def test_likelihoods(model):
    lp = {(r.label, r.term): r.log_prob for r in model.likelihoods.collect()}
    expected = {
        ("negative", "bad"): -0.731531, ("positive", "bad"): -1.990754,
        ("negative", "film"): -1.525220, ("positive", "film"): -1.482036,
        ("negative", "fun"): -2.298410, ("positive", "fun"): -2.450286,
        ("negative", "good"): -2.298410, ("positive", "good"): -0.768528,
        ("negative", "rare"): -2.298410, ("positive", "rare"): -2.450286,
    }
    assert lp == pytest.approx(expected, abs=1e-6)
    for label in ("negative", "positive"):
        assert sum(math.exp(v) for (c, _), v in lp.items() if c == label) == pytest.approx(1.0)


def test_weights(spark, model):
    w = feat.tfidf(_train(spark), model.idf, model.vocabulary).collect()
    got = {(r.record_no, r.term): r.weight for r in w}
    assert got == pytest.approx({
        (1, "film"): 0.466667, (1, "good"): 1.166667, (2, "film"): 0.7, (2, "good"): 0.875,
        (3, "good"): 1.75, (4, "bad"): 0.583333, (4, "film"): 0.466667, (4, "good"): 0.583333,
        (5, "bad"): 0.875, (5, "film"): 0.7, (6, "bad"): 1.166667, (6, "film"): 0.466667, (7, "bad"): 1.75,
    }, abs=1e-6)
    tf = feat.term_frequency(_train(spark), model.idf).groupBy(*KEY).agg(F.sum("tf").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in tf)


def test_scores_and_predictions(spark, model):
    texts = ["good", "good unseen rare", "bad", "bad film", "good bad", "rare", ""]
    scores = {(r.k, r.label): r.score for r in model.score(_texts(spark, texts), ["k"]).collect()}
    expected = [(-4.833147, -1.932710), (-4.833147, -1.932710), (-2.091110, -4.071606),
                (-2.518674, -3.367122), (-3.462129, -3.002158), (-0.810930, -0.587787), (-0.810930, -0.587787)]
    for k, (neg, pos) in enumerate(expected):
        assert scores[(k, "negative")] == pytest.approx(neg, abs=1e-6)
        assert scores[(k, "positive")] == pytest.approx(pos, abs=1e-6)
    labels = [r.label for r in model.predict(_texts(spark, texts), ["k"]).orderBy("k").collect()]
    assert labels == ["positive", "positive", "negative", "negative", "positive", "positive", "positive"]


def test_threshold_drops_terms_in_three_documents(spark):
    m = SentimentModel.fit(_train(spark, DOCS[:6]))
    assert {r.term for r in m.idf.collect()} == {"film", "good"}


def test_repeated_id_counts_in_n_but_once_in_df(spark):
    m = SentimentModel.fit(_train(spark, DOCS + [DOCS[6]]))
    assert {r.term: r.df for r in m.vocabulary.collect()}["bad"] == 4
    assert {r.term: r.idf for r in m.idf.collect()}["bad"] == pytest.approx(8 / 4)


def test_ties_go_to_the_first_label(spark):
    # Two classes with equal priors and no known terms tie exactly.
    docs = [("1", "positive", "x y"), ("2", "negative", "x y")]
    m = SentimentModel.fit(_train(spark, docs), min_df=1)
    assert m.predict(_texts(spark, ["", "unknown"]), ["k"]).select("label").distinct().first()[0] == "negative"


def test_vector_training_equals_relational_model_and_mllib(spark, model):
    train = _train(spark)
    weights = feat.tfidf(train, model.idf, model.vocabulary)
    vectors = feat.vectorize(train, weights, model.vocabulary)
    labels = train.join(model.labels, "label").select(*KEY, "label_id")
    examples = feat.training_examples(vectors, labels)
    nb = {(r.label, r.term_id): (r.log_prior, r.log_prob) for r in train_naive_bayes(examples).collect()}
    lp = {(r.label, r.term_id): r.log_prob for r in model.likelihoods.join(model.labels, "label")
          .select(F.col("label_id").cast("double").alias("label"), "term_id", "log_prob").collect()}
    assert {k: v[1] for k, v in nb.items()} == pytest.approx(lp)

    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import StructField, StructType, DoubleType

    rows = [(r.label, Vectors.sparse(r.size, r.indices, r.values)) for r in examples.collect()]
    df = spark.createDataFrame(rows, StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())]))
    fitted = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(df)
    theta = fitted.theta.toArray()
    pi = fitted.pi.toArray()
    for c in range(2):
        assert pi[c] == pytest.approx(nb[(float(c), 0)][0], abs=1e-9)
        for j in range(5):
            assert theta[c][j] == pytest.approx(nb[(float(c), j)][1], abs=1e-9)


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_join_broadcasts_only_the_bounded_model(spark, model):
    texts = _texts(spark, ["good film", "bad", "rare fun"])
    small = _plan(SentimentModel(*[getattr(model, n) for n in ("vocabulary", "labels", "idf", "priors", "likelihoods")]).predict(texts, ["k"]))
    assert "BroadcastHashJoin" in small
    spark.conf.set("moodflow.modelBroadcastBytes", "1")
    try:
        big_model = SentimentModel(*[getattr(model, n) for n in ("vocabulary", "labels", "idf", "priors", "likelihoods")])
        big = big_model.predict(texts, ["k"])
        labels = [r.label for r in big.orderBy("k").collect()]
        plan = _plan(big)
    finally:
        spark.conf.unset("moodflow.modelBroadcastBytes")
    # Over the bound the weights are shuffled into a sort-merge join, never broadcast.
    assert "SortMergeJoin" in plan
    assert labels == ["positive", "negative", "positive"]


def test_tokens_are_grouped_once_to_predict(spark, model):
    texts = _texts(spark, ["good film", "bad", "rare fun"])
    plan = model.predict(texts, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [k#" in plan and not re.search(r"Aggregate \[k#\d+L?, label#", plan)


def test_each_different_word_is_analysed_once(spark, model):
    """Texts are labelled as if each had been analysed by itself, whatever the size of the model."""
    texts = ["good GOOD films", "Bad's bad, bad", "a film's 3.5 __ goods", "bad film " * 40, "the", "", "x" * 300 + " good", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    expected = model.predict(df.withColumn("terms", analyze(F.col("text"))), ["k"]).select("k", "text", "label").collect()
    for limit in (None, "1"):
        if limit:
            spark.conf.set("moodflow.modelBroadcastBytes", limit)
        try:
            assert sorted(model.predict_text(df, ["k"], "text").collect()) == sorted(expected)
        finally:
            spark.conf.unset("moodflow.modelBroadcastBytes")
        plan = model.looked_up[0]._jdf.queryExecution().analyzed().toString()
        assert re.search(r"_stem_arrays.*Deduplicate", plan, re.S)
        model.forget_words()
    assert not model.looked_up
