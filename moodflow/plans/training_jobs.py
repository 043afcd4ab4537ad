"""Jobs that build the dictionaries, weights and the Naive Bayes model."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.operators import features as feat
from moodflow.operators import tuning
from moodflow.operators.dictionary import decode, dense_index
from moodflow.operators.labels import primary_label
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.operators.naive_bayes import train_naive_bayes as fit_examples
from moodflow.operators.windows import top_per_group
from moodflow.plans import common as P
from moodflow.session import run_folder

KEY = list(feat.ROW_KEY)


def _train(spark: SparkSession, root: str) -> DataFrame:
    return P.xml_training_rows(spark, root)


def _vocabulary(train: DataFrame) -> DataFrame:
    """``term, term_id, df`` of every training term."""
    cached: list[DataFrame] = []
    numbered = P.stored(dense_index(feat.document_frequency(train), "term", "term_id", cached=cached, unique=True), "vocabulary")
    for df in cached:
        df.unpersist()
    return numbered


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return _vocabulary(_train(spark, root)).drop("df")


def build_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return feat.build_label_dictionary(P.labelled_documents(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return feat.document_frequency(_train(spark, root))


def inverse_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    return feat.inverse_document_frequency(feat.document_frequency(train), train)


def _idf_and_train(spark: SparkSession, root: str):
    train = P.stored_training_rows(spark, P.labelled_documents(spark, root))
    return train, feat.inverse_document_frequency(feat.document_frequency(train), train)


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    train, idf = _idf_and_train(spark, root)
    return feat.term_frequency(train, idf)


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    train, idf = _idf_and_train(spark, root)
    return feat.tfidf(train, idf, feat.build_vocabulary(train))


def dictionary_encode(spark: SparkSession, root: str) -> DataFrame:
    docs = P.labelled_documents(spark, root)
    labels = feat.build_label_dictionary(docs)  # one row for each of the known labels
    return primary_label(docs).join(F.broadcast(labels), "label").select(*KEY, "label_id")


def dictionary_decode(spark: SparkSession, root: str) -> DataFrame:
    train, idf = _idf_and_train(spark, root)
    vocabulary = feat.build_vocabulary(train)
    ids = feat.tfidf(train, idf, vocabulary).select(*KEY, "term_id", "weight")
    return decode(ids, vocabulary, "term", "term_id").select(*KEY, "term", "weight")


def _vectors(spark: SparkSession, root: str):
    docs = P.labelled_documents(spark, root)
    train = P.stored_training_rows(spark, docs)
    model = SentimentModel.fit(train, label_docs=docs)
    weights = feat.tfidf(train, model.idf, model.vocabulary)
    return train, model, feat.vectorize(train, weights, model.vocabulary)


def vectorize(spark: SparkSession, root: str) -> DataFrame:
    return _vectors(spark, root)[2]


def _examples(spark: SparkSession, root: str) -> DataFrame:
    train, model, vectors = _vectors(spark, root)
    label_ids = train.join(F.broadcast(model.labels), "label").select(*KEY, "label_id")
    return feat.training_examples(vectors, label_ids)


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples(spark, root)


def train_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return fit_examples(_examples(spark, root))


def _model_rows(model: SentimentModel) -> DataFrame:
    """``label, term, term_id, idf, log_prior, log_prob`` of a bundle."""
    return (
        model.likelihoods.join(model.idf.select("term", "idf"), "term", "left")
        .join(model.priors.select("label", "log_prior"), "label")
        .select("label", "term", "term_id", "idf", "log_prior", "log_prob")
    )


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the XML corpus, write the bundle, reload it and list it."""
    return _model_rows(P.fit_xml_model(spark, root))


def train_from_delimited_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Convert the delimited corpus to XML, train from that folder, write the bundle."""
    return _model_rows(P.fit_delimited_model(spark, root))


def fit_model(spark: SparkSession, root: str) -> DataFrame:
    """The bundle as one row per vocabulary term, both classes side by side."""
    model = P.fit_xml_model(spark, root)

    def prior(label: str):
        return model.priors.where(F.col("label") == label).select(F.first("log_prior")).scalar()

    probs = model.likelihoods.groupBy("term").agg(
        F.max(F.when(F.col("label") == "negative", F.col("log_prob"))).alias("log_prob_negative"),
        F.max(F.when(F.col("label") == "positive", F.col("log_prob"))).alias("log_prob_positive"),
    )
    return (
        model.vocabulary.join(model.idf.select("term", "idf"), "term", "left")
        .join(probs, "term", "left")
        .select(
            "term", "term_id", "df", "idf",
            prior("negative").alias("log_prior_negative"),
            prior("positive").alias("log_prior_positive"),
            "log_prob_negative", "log_prob_positive",
        )
    )


def pruned_terms(spark: SparkSession, root: str) -> DataFrame:
    return _vocabulary(_train(spark, root)).where(F.col("df") < feat.MIN_DF)


def zero_vector_documents(spark: SparkSession, root: str) -> DataFrame:
    train, idf = _idf_and_train(spark, root)
    kept = train.select(*KEY, F.explode("terms").alias("term")).join(idf.select("term"), "term", "left_semi")
    return train.join(kept.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, "doc_id", F.size("terms").cast("int").alias("terms")
    )


def most_informative_terms(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Kept terms with the largest gap between the positive and negative likelihoods."""
    model = P.fit_xml_model(spark, root)
    lp = model.likelihoods.join(model.idf.select("term"), "term", "left_semi").groupBy("term").agg(
        (
            F.max(F.when(F.col("label") == "positive", F.col("log_prob")))
            - F.max(F.when(F.col("label") == "negative", F.col("log_prob")))
        ).alias("lift")
    )
    order = [F.abs("lift").desc(), F.col("term").asc()]
    top = lp.orderBy(*order).limit(k)
    return top.select("term", "lift", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def top_terms_per_label(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per label, the kept terms with the most total TF-IDF weight."""
    train, idf = _idf_and_train(spark, root)
    w = feat.weighted_tokens(
        train, feat.kept_terms(idf, feat.build_vocabulary(train)), KEY + ["label"]
    )
    sums = w.groupBy("label", "term").agg(F.sum("weight").alias("weight_sum"))
    ranked = top_per_group(sums, ["label"], "term", k, "weight_sum")
    return ranked.select("label", "term", "weight_sum", F.col("rank").cast("int").alias("rank"))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size (1% relative error)."""
    terms = _train(spark, root).select(F.explode("terms").alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd=0.01).cast("double").alias("v_estimate"))


def _predicted(train: DataFrame, test: DataFrame) -> DataFrame:
    """``actual, predicted`` of every test row, by a model of the training rows."""
    model = SentimentModel.fit(train)
    rows = model.predict(test.withColumnRenamed("label", "actual"), KEY, label_col="predicted")
    rows = P.stored(rows.select("actual", "predicted"), "predicted")
    model.release()
    return rows


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train on records marked TRAIN, report confusion counts on those marked TEST."""
    rows = P.stored_training_rows(spark, P.labelled_documents(spark, root, keep_split=True))
    predicted = _predicted(rows.where("split = 'TRAIN'"), rows.where("split = 'TEST'"))
    return predicted.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def cross_validated_accuracy(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """k-fold cross-validated accuracy over the XML training rows.

    Rows are assigned to folds by a hash of their document id, so copies of a
    document never sit on both sides of a split.  Returns one row per fold
    (``fold, test_rows, correct, accuracy``) and a final row with fold -1 for
    all folds together.
    """
    fold = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(""))), F.lit(folds)).cast("int")
    rows = P.stored_training_rows(spark, P.labelled_documents(spark, root)).withColumn("fold", fold)
    parts = [
        _predicted(rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)).withColumn("fold", F.lit(k))
        for k in range(folds)
    ]
    per_fold = reduce(DataFrame.unionByName, parts).groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("actual") == F.col("predicted")).alias("correct")
    )
    total = per_fold.agg(F.lit(-1).alias("fold"), F.sum("test_rows").alias("test_rows"), F.sum("correct").alias("correct"))
    return per_fold.unionByName(total).withColumn("accuracy", F.try_divide("correct", "test_rows"))


def tune_model_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Find the document-frequency threshold and smoothing that label best, and write the model trained with them.

    Rows of one corpus file are left out together.
    """
    docs = P.labelled_documents(spark, root)
    rows = P.stored_training_rows(spark, docs)
    fold = F.pmod("file_id", F.lit(tuning.FOLDS)).cast("int")
    settings = tuning.cross_validate(rows.withColumn("fold", fold)).persist()
    best = settings.where("rank = 1").first()
    model = SentimentModel.fit(rows, label_docs=docs, min_df=best["min_df"], smoothing=best["smoothing"])
    model.save(os.path.join(run_folder(spark, "tuned-model"), "bundle"))
    model.release()
    return settings
