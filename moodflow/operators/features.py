"""Term statistics and TF-IDF weights of the training documents.

The weighting is deliberately not the textbook one:

* ``N`` counts training rows, including rows with no terms and rows that
  share a document id;
* ``df(t)`` counts distinct document ids whose terms contain ``t``;
* a term is kept only when ``df(t) >= min_df`` (4 by default);
* ``idf(t) = N / df(t)`` with no logarithm and no smoothing;
* ``tf(t, d)`` is the count of ``t`` in row ``d`` over the row's kept tokens;
* the weight is ``tf * idf`` and the vector width ``V`` counts every
  vocabulary term, pruned ones included.

Training rows are keyed by ``file_id, record_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.operators.dictionary import dense_index

ROW_KEY = ("file_id", "record_no")
MIN_DF = 4


def build_vocabulary(train: DataFrame, terms_col: str = "terms", cached: list | None = None) -> DataFrame:
    """Every distinct term of the training rows as ``term, term_id``."""
    return dense_index(train.select(F.explode(terms_col).alias("term")), "term", "term_id", cached=cached)


def build_label_dictionary(docs: DataFrame, labels_col: str = "labels", cached: list | None = None) -> DataFrame:
    """Every distinct label of ``labels_col`` (an array) as ``label, label_id``.

    Labels are a small closed set (the documents have passed the label
    filter), so after a partially aggregated ``distinct`` the few remaining
    rows are numbered by one ordered window in a single task.
    """
    labels = docs.select(F.explode(labels_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"))


def document_frequency(train: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``term, df``: distinct document ids whose terms contain each term."""
    return (
        train.select("doc_id", F.explode(F.array_distinct(terms_col)).alias("term"))
        .groupBy("term")
        .agg(F.count_distinct("doc_id").alias("df"))
    )


def row_count(train: DataFrame):
    """``N`` as a scalar-subquery column."""
    return train.select(F.count(F.lit(1))).scalar()


def inverse_document_frequency(doc_freq: DataFrame, train: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Kept terms ``term, df, idf`` with ``idf = N / df``."""
    n = row_count(train)
    return doc_freq.where(F.col("df") >= min_df).select(
        "term", "df", (n.cast("double") / F.col("df")).alias("idf")
    )


def kept_terms(idf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term, term_id, idf`` of every kept term."""
    return idf.select("term", "idf").join(vocabulary.select("term", "term_id"), "term")


def weighted_tokens(train: DataFrame, kept: DataFrame, key=ROW_KEY, terms_col: str = "terms") -> DataFrame:
    """One row per training row and kept term: ``*key, term, term_id, tf, weight``.

    ``kept`` is ``term, term_id, idf``.  Rows without a kept token give none.
    """
    key = list(key)
    tokens = train.select(*key, F.explode(terms_col).alias("term"))
    # Counted before the join: the window below regroups the rows anyway, so
    # adaptive execution is free to split the join on a frequent term.
    per_term = tokens.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("_n")).join(kept, "term")
    total = F.sum("_n").over(Window.partitionBy(*key))
    tf = F.col("_n") / total
    return per_term.select(*key, "term", "term_id", tf.alias("tf"), (tf * F.col("idf")).alias("weight"))


def term_frequency(train: DataFrame, idf: DataFrame, key=ROW_KEY, terms_col: str = "terms") -> DataFrame:
    """``*key, term, tf`` for the kept terms of each training row."""
    kept = idf.select("term", "idf").withColumn("term_id", F.lit(None).cast("int"))
    return weighted_tokens(train, kept, key, terms_col).select(*key, "term", "tf")


def tfidf(train: DataFrame, idf: DataFrame, vocabulary: DataFrame, key=ROW_KEY, terms_col: str = "terms") -> DataFrame:
    """``*key, term_id, term, weight`` with ``weight = tf * idf``."""
    w = weighted_tokens(train, kept_terms(idf, vocabulary), key, terms_col)
    return w.select(*key, "term_id", "term", "weight")


def vectorize(train: DataFrame, weights: DataFrame, vocabulary: DataFrame, key=ROW_KEY) -> DataFrame:
    """Sparse vectors ``*key, size, indices, values``, one per training row.

    ``size`` is the full vocabulary size; a row without kept terms gets the
    zero vector (empty indices and values).  Entries are in id order.
    """
    key = list(key)
    v = vocabulary.select(F.count(F.lit(1))).scalar().cast("int")
    entries = weights.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_e")
    )
    rows = train.select(*key).join(entries, key, "left")
    e = F.coalesce(F.col("_e"), F.array().cast("array<struct<term_id:int,weight:double>>"))
    return rows.select(
        *key,
        v.alias("size"),
        F.transform(e, lambda x: x["term_id"]).alias("indices"),
        F.transform(e, lambda x: x["weight"]).alias("values"),
    )


def training_examples(vectors: DataFrame, label_ids: DataFrame, key=ROW_KEY) -> DataFrame:
    """``*key, label (double), size, indices, values`` ready for fitting."""
    key = list(key)
    return vectors.join(label_ids.select(*key, "label_id"), key).select(
        *key, F.col("label_id").cast("double").alias("label"), "size", "indices", "values"
    )


def keep_known_terms(messages: DataFrame, idf: DataFrame, key, terms_col: str = "terms") -> DataFrame:
    """Keep only the kept (trained, unpruned) terms of each message, in order.

    Returns ``*key, terms``; messages left with no term get an empty array.
    """
    key = list(key)
    pos = messages.select(*key, F.posexplode(terms_col).alias("_pos", "term"))
    known = pos.join(idf.select("term"), "term", "left_semi")
    kept = known.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_pos", "term"))).alias("_t"))
    return (
        messages.select(*key)
        .join(kept, key, "left")
        .select(
            *key,
            F.coalesce(F.transform("_t", lambda x: x["term"]), F.array().cast("array<string>")).alias("terms"),
        )
    )
