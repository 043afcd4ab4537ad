"""Label handling for training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.sources.corpus import KNOWN_LABELS


def filter_labels(docs: DataFrame, allowed=KNOWN_LABELS, labels_col: str = "labels") -> DataFrame:
    """Keep only allowed labels, once each in order of first appearance.

    Documents left without a label are dropped; empty bodies and repeated
    ids stay.
    """
    allowed_arr = F.array(*[F.lit(x) for x in allowed])
    kept = F.array_distinct(F.filter(F.col(labels_col), lambda x: F.array_contains(allowed_arr, x)))
    return docs.withColumn(labels_col, kept).where(F.size(labels_col) > 0)


def primary_label(docs: DataFrame, labels_col: str = "labels") -> DataFrame:
    """Assign each document its first label as ``label``; ``labels`` is dropped."""
    return docs.withColumn("label", F.get(F.col(labels_col), 0)).drop(labels_col)
