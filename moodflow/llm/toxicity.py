"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier learns from two
sets: documents marked as toxic, and documents drawn from the whole corpus
whose marks are not looked at.  With the share of toxic documents (the class
prior) known, the risk on harmless text is the risk of calling everything
unlabelled harmless, less the part that toxic documents have in it.  That
difference cannot be negative in truth; when the fit drives it below zero,
the step is reversed, which keeps the model from learning the sample by heart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.ngrams import Examples, Kind, LinearScorer, sample_rows, score_texts
from moodflow.llm.tables import held_out, table

# Largest numbers of toxic and of unlabelled documents the classifier is fitted on.
MAX_TOXIC = 3000
MAX_UNLABELLED = 6000
THRESHOLD = 0.5
# Inflected forms of one insult share their beginning.
INDICATORS = Kind(stems=(4, 6))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_positive_unlabelled(
    toxic: Examples, unlabelled: Examples, width: int, prior: float, steps: int = 300, penalty: float = 2e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the corrected logistic risk, by Adam with soft thresholding."""
    weights, bias = np.zeros(width), np.log(prior / (1 - prior))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        p, u = toxic.dot(weights) + bias, unlabelled.dot(weights) + bias
        harmless = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        up, uu = prior * _sigmoid(p) / len(p), _sigmoid(u) / len(u)
        # Slopes of the risk by each example's margin.
        by_p, by_u = (-prior * _sigmoid(-p) / len(p) - up, uu) if harmless >= 0 else (up, -uu)
        slope = np.append(
            toxic.transposed_dot(by_p, width) + unlabelled.transposed_dot(by_u, width), by_p.sum() + by_u.sum()
        )
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        scale = 0.05 / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
        move = scale * first / (1 - 0.9**step)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty * scale[:-1], 0)
        bias -= move[-1]
    return weights, float(bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> LinearScorer:
    """Fit on documents that are not held out.

    ``labels`` has the document's id and ``toxic``, 1 or 0; null marks are
    ignored.  Without any toxic example every text gets the score 0.
    """
    marks = labels.select(F.col(doc_id).alias("doc_id"), "toxic").where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))
    )
    prior = marks.agg(F.avg("toxic")).first()[0]
    if not prior:
        return LinearScorer(np.zeros(0, np.int64), np.zeros(0), -500.0)
    prior = min(prior, 0.99)
    shuffled = F.xxhash64("doc_id", F.lit(7))
    toxic = marks.where("toxic = 1").select("doc_id").distinct().orderBy(shuffled, "doc_id").limit(max_toxic)
    ids = docs.select(F.col(doc_id).alias("doc_id")).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    anyone = ids.orderBy(shuffled, "doc_id").limit(max_unlabelled).distinct()
    chosen = toxic.withColumn("is_toxic", F.lit(True)).unionByName(anyone.withColumn("is_toxic", F.lit(False)))
    # Only n-grams that several toxic documents hold can speak for toxicity.
    sample, rows, vocabulary = sample_rows(docs, chosen, doc_id, text, INDICATORS, least=3, counted="is_toxic")
    is_toxic = sample.column("is_toxic").to_numpy().astype(bool)
    p, u = rows.take(np.flatnonzero(is_toxic)), rows.take(np.flatnonzero(~is_toxic))
    del rows
    if not len(p) or not len(u):
        return LinearScorer(vocabulary, np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior))))
    weights, bias = fit_positive_unlabelled(p, u, len(vocabulary), prior)
    used = weights != 0
    return LinearScorer(vocabulary[used], weights[used], bias, INDICATORS)


def score_toxicity(docs: DataFrame, model: LinearScorer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    One row per input row.  A null or empty text gets the score of a text
    without known words; repeated rows get equal scores.
    """
    rows = docs.select(doc_id, text).withColumn("held_out", held_out(F.col(doc_id)))
    return score_texts(rows, model, THRESHOLD, text, keep=[doc_id, "held_out"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn toxicity from the marked documents and score every document."""
    docs = table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
