"""Jobs that apply the XML-trained model to other texts in batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.operators.opinions import authors_by_opinion, first_copies
from moodflow.plans import common as P
from moodflow.session import run_folder
from moodflow.sources import corpus as C
from moodflow.sources import statuses as S
from moodflow.streaming.live_table import LiveTable


def _delimited_terms(spark: SparkSession, root: str) -> DataFrame:
    return P.spread(P.delimited_corpus(spark, root), "line_id").withColumn("terms", analyze(F.col("text")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every delimited text scored against every class: ``line_id, label, score``."""
    model = P.fit_xml_model(spark, root)
    return model.score(_delimited_terms(spark, root), ["line_id"])


def predict_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every delimited text with its best-scoring label: ``line_id, label``."""
    model = P.fit_xml_model(spark, root)
    docs = _delimited_terms(spark, root).select("line_id", "terms")
    return model.predict(docs, ["line_id"]).select("line_id", "label")


def _classified(spark: SparkSession, root: str, statuses: DataFrame, model: SentimentModel | None = None) -> DataFrame:
    """Ingested statuses with their ``label``."""
    model = model or P.fit_xml_model(spark, root)
    return model.predict(statuses.withColumn("terms", analyze(F.col("content"))), ["line_id"]).drop("terms")


def classify_statuses_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested English status with its label: ``line_id, content, label``."""
    statuses = P.spread(P.ingested(spark, root).select("line_id", "content"), "line_id")
    return _classified(spark, root, statuses).select("line_id", "content", "label")


def purge_deleted_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Store the labelled statuses, then remove those that delete notices in the feed name.

    Only the hours that hold such a status are rewritten, and their old files
    are removed, so no file keeps a deleted text.
    """
    lines = S.with_status_id(P.status_lines(spark, root))
    hour = F.floor(F.unix_seconds("received_at") / 3600).cast("long").alias("hour")
    statuses = P.spread(S.ingest(lines).select("line_id", "status_id", "content", hour), "line_id")
    path = os.path.join(run_folder(spark, "statuses"), "labelled")
    stored = LiveTable(path, "line_id bigint, status_id bigint, content string, label string", "hour")
    stored.append(_classified(spark, root, statuses), 0)

    deleted = S.deleted_ids(lines)
    stored.rewrite(
        spark, 0,
        change=lambda rows: rows.join(deleted, "status_id", "left_anti"),
        where=lambda rows: rows.join(deleted, "status_id", "left_semi"),
    )
    stored.remove_replaced(spark)
    return stored.read(spark).select("line_id", "status_id", "content", "label")


def cross_corpus_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the XML-trained model on the delimited corpus topics."""
    model = P.fit_xml_model(spark, root)
    rows = C.to_tweet_rows(P.delimited_corpus(spark, root)).where(F.col("topic").isNotNull())
    rows = rows.withColumn("terms", analyze(F.col("body")))
    pred = model.predict(rows.select("line_id", "topic", "terms"), ["line_id"], label_col="predicted")
    return pred.groupBy(F.col("topic").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def label_flip_between_models(spark: SparkSession, root: str) -> DataFrame:
    """Stream messages labelled differently by the XML-trained and the delimited-trained model.

    Returns ``shard_id, seq_no, line_no, content, xml_label, delimited_label``
    for every message whose two labels differ, to compare the corpora before
    switching the serving model.
    """
    xml_model = P.fit_xml_model(spark, root)
    delimited = P.fit_delimited_model(spark, root)
    key = ["shard_id", "seq_no", "line_no"]
    msgs = P.messages(spark, root).select(*key, "content").withColumn("terms", analyze(F.col("content")))
    msgs = P.stored(msgs, "analysed-messages")  # both models go over them twice
    a = xml_model.predict(msgs, key, label_col="xml_label").drop("terms")
    b = delimited.predict(msgs.select(*key, "terms"), key, label_col="delimited_label").select(*key, "delimited_label")
    return a.join(b, key).where(F.col("xml_label") != F.col("delimited_label")).select(
        *key, "content", "xml_label", "delimited_label"
    )


def count_authors_by_opinion(spark: SparkSession, root: str) -> DataFrame:
    """Authors holding each label, minute by minute, one vote each; repeated lines of the feed count once."""
    model = P.fit_xml_model(spark, root)
    lines = S.with_author(first_copies(P.status_lines(spark, root)))
    # Stored, since scoring goes over them twice and parsing is most of the work.
    statuses = P.stored(S.ingest(lines).select("line_id", "received_at", "author", "content"), "authored-statuses")
    return authors_by_opinion(_classified(spark, root, statuses, model), model.priors)
