"""Multinomial Naive Bayes over TF-IDF weights, trained and applied relationally.

With ``C`` classes, ``n(c)`` training rows in class ``c``, ``N`` rows in all,
``S(c, t)`` the summed weight of term ``t`` over class ``c`` and ``V`` the
full vocabulary size (smoothing 1)::

    log_prior(c)   = ln(n(c) + 1) - ln(N + C)
    log_prob(c, t) = ln(S(c, t) + 1) - ln(sum_t S(c, t) + V)
    score(d, c)    = log_prior(c) + sum_t x(d, t) * log_prob(c, t)

The model is a set of tables, never a driver-side object, so its size is not
limited by driver memory: scoring explodes message terms, joins them to the
per-term weights and sums per message.  Only per-class values (one row per
class) travel outside tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import analyze_words, written_words
from moodflow.operators import features as feat

BUNDLE_TABLES = ("vocabulary", "labels", "idf", "priors", "likelihoods")
# Size bound for broadcasting the model's term weights, and the bytes that one
# weight row (term, label, weight) is taken to occupy besides its term.
MODEL_BROADCAST_BYTES = 256 * 1024 * 1024
WEIGHT_ROW_BYTES = 96


def _class_array(priors: DataFrame):
    """Scalar-subquery array of ``struct(label, log_prior)``, sorted by label."""
    return priors.select(F.array_sort(F.collect_list(F.struct("label", "log_prior")))).scalar()


def train_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit to ``label (double), size, indices, values`` examples.

    Returns ``label, term_id, log_prior, log_prob`` for every class and every
    index 0..size-1.
    """
    spark = examples.sparkSession
    per_class = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    n_all = examples.select(F.count(F.lit(1))).scalar()
    n_cls = per_class.select(F.count(F.lit(1))).scalar()
    v = examples.select(F.max("size")).first()[0] or 0
    entries = examples.select(
        "label", F.explode(F.arrays_zip("indices", "values")).alias("e")
    ).select("label", F.col("e.indices").alias("term_id"), F.col("e.values").alias("x"))
    sums = entries.groupBy("label", "term_id").agg(F.sum("x").alias("s"))
    totals = sums.groupBy("label").agg(F.sum("s").alias("total"))
    classes = per_class.join(totals, "label", "left").select(
        "label",
        (F.log(F.col("n") + smoothing) - F.log(n_all + n_cls * smoothing)).alias("log_prior"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
    )
    class_arr = classes.select(F.collect_list(F.struct("label", "log_prior", "total"))).scalar()
    grid = spark.range(v).select(F.col("id").cast("int").alias("term_id"), F.inline(class_arr))
    return grid.join(sums, ["label", "term_id"], "left").select(
        "label",
        "term_id",
        "log_prior",
        (F.log(F.coalesce("s", F.lit(0.0)) + smoothing) - F.log(F.col("total") + v * smoothing)).alias("log_prob"),
    )


@dataclass
class SentimentModel:
    """The model bundle: dictionaries, IDF table, priors and likelihoods.

    * ``vocabulary``: ``term, term_id, df`` for every training term;
    * ``labels``: ``label, label_id`` for every label on the documents;
    * ``idf``: ``term, df, idf`` for the kept terms;
    * ``priors``: ``label, n, log_prior`` for every training class;
    * ``likelihoods``: ``label, term, term_id, log_prob`` for every class and
      vocabulary term, pruned terms included.
    """

    vocabulary: DataFrame
    labels: DataFrame
    idf: DataFrame
    priors: DataFrame
    likelihoods: DataFrame
    cached: list = field(default_factory=list, repr=False, compare=False)
    # Words looked up for texts that are being labelled.
    looked_up: list = field(default_factory=list, repr=False, compare=False)

    # Building -----------------------------------------------------------
    @classmethod
    def fit(
        cls,
        train: DataFrame,
        label_docs: DataFrame | None = None,
        min_df: int = feat.MIN_DF,
        smoothing: float = 1.0,
        key=feat.ROW_KEY,
    ) -> "SentimentModel":
        """Fit from analysed training rows ``*key, doc_id, label, terms``.

        ``label_docs`` holds the ``labels`` arrays the label dictionary is
        built from; by default the training labels.  The training rows are
        persisted once and shared by every pass.
        """
        key = list(key)
        level = StorageLevel.MEMORY_AND_DISK
        train = train.select(*key, "doc_id", "label", "terms").persist(level)
        cached = [train]

        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist(level))
            return df

        doc_freq = feat.document_frequency(train)
        vocabulary = keep(feat.dense_index(doc_freq, "term", "term_id", cached=cached, unique=True))
        if label_docs is None:
            label_docs = train.select(F.array("label").alias("labels"))
        labels = keep(feat.build_label_dictionary(label_docs, cached=cached))
        idf = keep(feat.inverse_document_frequency(vocabulary.select("term", "df"), train, min_df))
        weights = feat.weighted_tokens(train, feat.kept_terms(idf, vocabulary), key + ["label"])
        n_all = feat.row_count(train)
        per_class = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        n_cls = per_class.select(F.count(F.lit(1))).scalar()
        priors = keep(
            per_class.select(
                "label", "n", (F.log(F.col("n") + smoothing) - F.log(n_all + n_cls * smoothing)).alias("log_prior")
            )
        )
        sums = keep(weights.groupBy("label", "term_id").agg(F.sum("weight").alias("s")))
        totals = sums.groupBy("label").agg(F.sum("s").alias("total"))
        v = vocabulary.select(F.count(F.lit(1))).scalar()
        classes = priors.join(totals, "label", "left").select(
            "label", F.coalesce("total", F.lit(0.0)).alias("total")
        )
        class_arr = classes.select(F.collect_list(F.struct("label", "total"))).scalar()
        grid = vocabulary.select("term", "term_id", F.inline(class_arr))
        likelihoods = grid.join(sums, ["label", "term_id"], "left").select(
            "label",
            "term",
            "term_id",
            (F.log(F.coalesce("s", F.lit(0.0)) + smoothing) - F.log(F.col("total") + v * smoothing)).alias(
                "log_prob"
            ),
        )
        return cls(vocabulary, labels, idf, priors, likelihoods, cached)

    def release(self) -> None:
        """Unpersist the intermediate frames fitting cached (after save or checkpoint)."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()

    def save(self, path: str, mode: str = "errorifexists") -> None:
        """Write every table of the bundle as parquet under ``path``.

        An existing bundle is an error unless ``mode`` says otherwise.
        """
        for name in BUNDLE_TABLES:
            getattr(self, name).write.mode(mode).parquet(os.path.join(path, name))

    def checkpoint(self) -> "SentimentModel":
        """Materialise every table in the checkpoint folder, cutting lineage.

        A fitted model is a set of lazy plans over the training data; scoring
        many batches with it should use a checkpointed or saved bundle.
        """
        from moodflow.session import checkpoint_root

        spark = self.vocabulary.sparkSession
        checkpoint_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        model = SentimentModel(*[getattr(self, name).checkpoint() for name in BUNDLE_TABLES])
        self.release()
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Read a bundle written by :meth:`save`."""
        return cls(*[spark.read.parquet(os.path.join(path, name)) for name in BUNDLE_TABLES])

    # Using ----------------------------------------------------------------
    def term_weights(self) -> DataFrame:
        """``term, label, w`` with ``w = idf * log_prob`` for the kept terms."""
        return self.idf.select("term", "idf").join(self.likelihoods.select("label", "term", "log_prob"), "term").select(
            "term", "label", (F.col("idf") * F.col("log_prob")).alias("w")
        )

    def weights_size_bytes(self) -> int:
        """Estimated in-memory size of :meth:`term_weights` (kept terms x classes)."""
        if getattr(self, "_weights_bytes", None) is None:
            row = F.octet_length("term") + WEIGHT_ROW_BYTES
            self._weights_bytes = self.priors.count() * (self.idf.agg(F.sum(row)).first()[0] or 0)
        return self._weights_bytes

    def _labels(self) -> list[tuple[str, float]]:
        """The classes with their priors, in label order: a row per class."""
        if getattr(self, "_classes", None) is None:
            rows = self.priors.select("label", "log_prior").collect()
            self._classes = sorted((r[0], r[1]) for r in rows)
        return self._classes

    def _wide_weights(self) -> DataFrame:
        """``term, ws``: the weights of each kept term in label order, null for a class that has none."""
        weight = [F.max(F.when(F.col("label") == label, F.col("w"))) for label, _ in self._labels()]
        return self.term_weights().groupBy("term").agg(F.array(*weight).alias("ws"))

    def _weights_for_join(self, wide: bool = False) -> DataFrame:
        """The term weights with a join strategy chosen by their checked size.

        Weights under ``moodflow.modelBroadcastBytes`` (default 256 MiB) are
        broadcast to every task.  Larger models are shuffled by term and
        joined with a sort-merge join, whose skewed (hot-term) partitions
        adaptive execution splits.  Message tokens, which grow with the
        stream, are never the broadcast side.
        """
        return self._sized(self._wide_weights() if wide else self.term_weights(), self.weights_size_bytes())

    def _sized(self, weights: DataFrame, size: int) -> DataFrame:
        limit = int(self.idf.sparkSession.conf.get("moodflow.modelBroadcastBytes", str(MODEL_BROADCAST_BYTES)))
        return F.broadcast(weights) if size <= limit else weights.hint("merge")

    def _hits(self, df: DataFrame, key, terms_col: str) -> DataFrame:
        tokens = df.select(*key, F.explode(terms_col).alias("term"))
        return (
            tokens.join(self._weights_for_join(), "term")
            .groupBy(*key, "label")
            .agg(F.sum("w").alias("s"), F.count(F.lit(1)).alias("kept"))
        )

    def score(self, df: DataFrame, key, terms_col: str = "terms") -> DataFrame:
        """``*key, label, score`` for every row of ``df`` and every class.

        A row without kept terms scores its class prior.
        """
        key = list(key)
        base = df.select(*key, F.inline(_class_array(self.priors)))
        hits = self._hits(df, key, terms_col)
        s = F.coalesce(F.col("s") / F.col("kept"), F.lit(0.0))
        return base.join(hits, key + ["label"], "left").select(*key, "label", (F.col("log_prior") + s).alias("score"))

    def predict(self, df: DataFrame, key, terms_col: str = "terms", label_col: str = "label") -> DataFrame:
        """``df`` with ``label_col``, the best-scoring class of each row.

        Exact ties go to the label first in ascending order; a row without
        kept terms gets the class with the largest prior.
        """
        tokens = df.select(*key, F.explode(terms_col).alias("term"))
        return self._best(df, list(key), tokens.join(self._weights_for_join(wide=True), "term"), label_col)

    def predict_text(self, df: DataFrame, key, text_col: str, label_col: str = "label") -> DataFrame:
        """:meth:`predict` for texts that are not analysed yet.

        A word has the same term in every text, so each different word is
        analysed once and not at all its places.  The words that the model
        knows stay persisted until :meth:`forget_words`.
        """
        key = list(key)
        words = df.select(*key, F.explode(written_words(F.col(text_col))).alias("word"))
        terms = words.select("word").distinct().select("word", F.explode(analyze_words(F.array("word"))).alias("term"))
        known = terms.join(self._weights_for_join(wide=True), "term").select("word", "ws").persist(StorageLevel.MEMORY_AND_DISK)
        self.looked_up.append(known)
        row = F.octet_length("word") + WEIGHT_ROW_BYTES * max(len(self._labels()), 1)
        size = known.agg(F.sum(row)).first()[0] or 0
        return self._best(df, key, words.join(self._sized(known, size), "word"), label_col)

    def forget_words(self) -> None:
        """Release what :meth:`predict_text` persisted, once its results are stored."""
        while self.looked_up:
            self.looked_up.pop().unpersist()

    def _best(self, df: DataFrame, key: list[str], tokens: DataFrame, label_col: str) -> DataFrame:
        """``df`` with its best-scoring class, given ``*key, ws`` for every kept token."""
        labels = self._labels()
        # One row per token, with a sum for each class, so that rows are grouped once.
        per_row = tokens.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_kept"), *[F.sum(F.get("ws", i)).alias(f"_s{i}") for i in range(len(labels))]
        )
        scored = [
            F.struct(
                (-(F.lit(prior) + F.coalesce(F.col(f"_s{i}") / F.col("_kept"), F.lit(0.0)))).alias("neg"),
                F.lit(label).alias("label"),
            )
            for i, (label, prior) in enumerate(labels)
        ]
        best = F.array_min(F.array(*scored))["label"] if labels else F.lit(None).cast("string")
        return (
            df.join(per_row, key, "left")
            .withColumn(label_col, best)
            .drop("_kept", *[f"_s{i}" for i in range(len(labels))])
        )
