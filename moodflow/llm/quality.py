"""Text quality from a support vector machine on Naive Bayes features.

Every n-gram indicator is scaled by its log-count ratio: how much more often
good documents hold it than bad ones.  A linear support vector machine is
fitted on the scaled indicators by dual coordinate descent.  Its margins turn
into probabilities with a logistic curve, fitted on examples that the machine
has not seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.ngrams import Examples, Kind, LinearScorer, sample_rows, score_texts
from moodflow.llm.tables import free_name, held_out, map_text, table

# Largest number of labelled documents the classifier is fitted on.
MAX_LABELLED = 9000
THRESHOLD = 0.3
INDICATORS = Kind(longest=2, shapes=True)


def log_count_ratios(rows: Examples, good: np.ndarray, width: int, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram, the log ratio of its smoothed shares among good and among bad documents."""
    p = smoothing + rows.transposed_dot(good.astype(float), width)
    q = smoothing + rows.transposed_dot((~good).astype(float), width)
    return np.log(p / p.sum()) - np.log(q / q.sum())


def fit_support_vectors(
    rows: Examples, scale: np.ndarray, good: np.ndarray, cost: float = 0.1, rounds: int = 15
) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss by updating one dual variable at a time; returns weights and bias.

    The rarer class weighs as much as the other in total.
    """
    y = np.where(good, 1.0, -1.0)
    limit = cost * len(y) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    norm = rows.dot(scale**2) + 1  # the bias is the weight of a feature that is always 1
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(y))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(y)):
            own = rows.columns[rows.offsets[i] : rows.offsets[i + 1]]
            values = scale[own]
            slope = y[i] * (weights[own] @ values + bias) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weights[own] += step * values
                bias += step
                dual[i] = new
    return weights, bias


def fit_logistic_curve(margin: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton's method.

    The targets stop short of 0 and 1 by one example per class, so that
    classes without overlap still give a finite slope.
    """
    n, m = good.sum(), (~good).sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (m + 2))
    x = np.stack([margin, np.ones(len(margin))], 1)
    curve = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * curve), -2, 2)
    return float(max(curve[0], 0.0)), float(curve[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED
) -> LinearScorer:
    """Fit on labelled documents that are not held out.

    ``labels`` has the document's id and ``quality``, 1 or 0; null marks are
    ignored.  If one of the classes has no example, every text gets the other.
    """
    marks = labels.select(F.col(doc_id).alias("doc_id"), "quality").where(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))
    )
    chosen = marks.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(max_labelled).dropDuplicates(["doc_id"])
    sample, rows, vocabulary = sample_rows(docs, chosen, doc_id, text, INDICATORS, least=5)
    order = np.argsort(sample.column("doc_id").to_numpy(), kind="stable")
    good = sample.column("quality").to_numpy()[order] == 1
    if not len(good) or good.all() or not good.any():
        return LinearScorer(np.zeros(0, np.int64), np.zeros(0), 500.0 if good.all() else -500.0)
    unseen = np.arange(len(good)) % 4 == 3
    seen = rows.take(order[~unseen])
    scale = log_count_ratios(seen, good[~unseen], len(vocabulary))
    weights, bias = fit_support_vectors(seen, scale, good[~unseen])
    weights = weights * scale
    slope, shift = fit_logistic_curve(rows.take(order[unseen]).dot(weights) + bias, good[unseen])
    return LinearScorer(vocabulary, weights * slope, bias * slope + shift, INDICATORS)


def score_quality(docs: DataFrame, model: LinearScorer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    One row per input row.  A null or empty text gets the score of a text
    without known n-grams; repeated rows get equal scores.
    """
    rows = docs.select(doc_id, text).withColumn("held_out", held_out(F.col(doc_id)))
    return score_texts(rows, model, THRESHOLD, text, keep=[doc_id, "held_out"])


def keep_good_documents(docs: DataFrame, model: LinearScorer, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    verdict = free_name(docs, "good")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts):
        return [shared.value.scores(texts) >= THRESHOLD]

    return map_text(docs, judge, f"{verdict} boolean", text).where(verdict).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labelled documents and score every document."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))
