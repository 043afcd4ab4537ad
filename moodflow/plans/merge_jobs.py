"""One training corpus made of two."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import clean_text
from moodflow.operators.labels import primary_label
from moodflow.plans import common as P
from moodflow.session import run_folder
from moodflow.sources import corpus as C


def merged_texts(xml: DataFrame, delimited: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct texts of two corpora (``body, label``), and those that occur with more than one label.

    The first has ``body, label, from_xml, from_delimited``, the second
    ``body, label, n``.  Texts are equal if they are so once cleaned.
    """
    def rows(corpus: DataFrame, from_xml: int) -> DataFrame:
        return corpus.select(
            clean_text(F.col("body")).alias("body"), "label", F.lit(from_xml).alias("x"), F.lit(1 - from_xml).alias("d")
        )

    counts = rows(xml, 1).union(rows(delimited, 0)).groupBy("body", "label").agg(F.sum("x").alias("x"), F.sum("d").alias("d"))
    # A text has a row for each label here.
    texts = counts.groupBy("body").agg(F.collect_list(F.struct("label", "x", "d")).alias("labels"))
    texts = P.stored(texts, "merged-texts")
    one = F.get("labels", F.lit(0))
    kept = texts.where(F.size("labels") == 1).select(
        "body", one["label"].alias("label"), one["x"].alias("from_xml"), one["d"].alias("from_delimited")
    )
    contradictory = texts.where(F.size("labels") > 1).select("body", F.inline("labels"))
    return kept, contradictory.select("body", "label", (F.col("x") + F.col("d")).alias("n"))


def merge_training_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Merge the XML and the delimited corpus, and train the serving model on the result.

    Texts that occur with both labels are left out and written to a table of
    their own, with their rows per label.  The merged corpus is written as
    XML, each text under the SHA-256 of itself as id, and the model is trained
    on what that folder reads back as.
    """
    run = run_folder(spark, "merged-corpus")
    delimited = C.to_tweet_rows(P.delimited_corpus(spark, root)).where("topic is not null").withColumnRenamed("topic", "label")
    merged, contradictory = merged_texts(primary_label(P.labelled_documents(spark, root)), delimited)
    contradictory.write.parquet(os.path.join(run, "set-aside"))
    C.write_xml_corpus(merged.select(F.sha2("body", 256).alias("doc_id"), F.col("label").alias("topic"), "body"), os.path.join(run, "xml"))
    docs = P.spread(C.scan_xml_folder(spark, os.path.join(run, "xml")), "file_id", "record_no")
    P.stored_model(spark, docs, os.path.join(run, "bundle"))
    return merged
