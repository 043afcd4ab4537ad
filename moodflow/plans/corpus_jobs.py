"""Jobs over the training corpora: reading, converting, validating."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import clean_text as clean_text_col
from moodflow.operators.labels import filter_labels as filter_labels_op
from moodflow.operators.labels import primary_label as primary_label_op
from moodflow.plans import common as P
from moodflow.session import run_folder
from moodflow.sources import corpus as C


def scan_delimited_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Delimited corpus lines as ``line_id, doc_id, label, text``.

    Any action on the result also counts all and dropped lines, as observed
    metrics named ``scan_delimited_corpus``.
    """
    return P.delimited_corpus(spark, root, observation="scan_delimited_corpus").select("line_id", "doc_id", "label", "text")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every usable delimited line: ``line_id, clean``."""
    return P.delimited_corpus(spark, root).select("line_id", clean_text_col(F.col("text")).alias("clean"))


def _converted(spark: SparkSession, root: str) -> DataFrame:
    return C.to_tweet_rows(P.delimited_corpus(spark, root))


LOG = logging.getLogger("moodflow")


def convert_delimited_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Convert the delimited corpus to an XML corpus folder.

    Writes one TWEET record per usable line into the job's run folder
    (``xml/``), logs how many lines were dropped as malformed, and returns
    the converted rows ``line_id, doc_id, topic, body``.
    """
    obs = Observation("convert_delimited_corpus")
    rows = C.to_tweet_rows(P.delimited_corpus(spark, root, observation=obs))
    path = os.path.join(run_folder(spark, "convert"), "xml")
    C.write_xml_corpus(rows, path)
    metrics = obs.get
    LOG.info("converted %s lines into %s; dropped %s malformed lines",
             metrics["lines"] - metrics["dropped_lines"], path, metrics["dropped_lines"])
    return _converted(spark, root).select("line_id", "doc_id", "topic", "body")


def write_xml_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the converted corpus as XML and read the folder back as UTF-8."""
    path = os.path.join(run_folder(spark, "xml-corpus"), "xml")
    C.write_xml_corpus(_converted(spark, root), path)
    docs = C.scan_xml_folder(spark, path)
    return docs.select("doc_id", "labels", "body")


def scan_xml_corpus(spark: SparkSession, root: str) -> DataFrame:
    """XML corpus records as ``file_id, record_no, doc_id, body, labels``.

    Records that are not well-formed are set aside in the same pass, in the
    job's run folder, and their number is logged.
    """
    path = os.path.join(run_folder(spark, "xml-scan"), "records")
    documents, malformed = C.set_aside_malformed(P.parsed_xml_records(spark, root), path)
    LOG.info("set aside %s malformed records under %s", malformed.count(), path)
    return documents


def xml_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed XML records, also written to the job's ``quarantine/`` folder."""
    bad = C.xml_quarantine(P.xml_corpus_files(spark, root))
    path = os.path.join(run_folder(spark, "xml-quarantine"), "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def filter_labels(spark: SparkSession, root: str) -> DataFrame:
    """XML documents with only the known labels, once each."""
    return filter_labels_op(P.xml_documents(spark, root))


def primary_label(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: each labelled document with its first label."""
    return primary_label_op(filter_labels_op(P.xml_documents(spark, root)))


def corpus_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Delimited lines per file and outcome (usable or its first defect)."""
    lines = P.table(spark, root, "corpus_lines").select("file_name", "line")
    f = C.split_fields(F.col("line"))
    status = (
        F.when(F.size(f) < 3, "few_fields")
        .when(~F.get(f, 1).isin(*C.KNOWN_LABELS), "other_label")
        .when(clean_text_col(F.get(f, 2)) == "", "empty_text")
        .when(F.size(f) > 3, "extra_fields")
        .otherwise("ok")
    )
    return lines.groupBy("file_name", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per primary label and corpus split, with empty bodies."""
    rows = primary_label_op(filter_labels_op(P.xml_documents(spark, root, keep_split=True)))
    return rows.groupBy("label", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("body") == "", 1)).alias("empty_bodies")
    )


def duplicate_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Training document ids held by more than one training row."""
    rows = primary_label_op(filter_labels_op(P.xml_documents(spark, root)))
    return (
        rows.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("body").alias("bodies"))
        .where(F.col("rows") > 1)
    )


# Equivalent SQL (DuckDB, tables as views under their names) for the jobs above
# whose results plain SQL can state.
_SPLIT_LINE = "string_split(replace(line, chr(13), ''), '%%%')"
_CLEAN = "trim(regexp_replace(replace({x}, '\"', ''), '[ \\t\\n\\r\\v\\f]+', ' ', 'g'), ' ')"

SCAN_DELIMITED_CORPUS_SQL = f"""
SELECT line_id, f[1] AS doc_id, f[2] AS label, f[3] AS text
FROM (SELECT line_id, {_SPLIT_LINE} AS f FROM corpus_lines)
WHERE len(f) >= 3
"""

CLEAN_TEXT_SQL = f"""
SELECT line_id, {_CLEAN.format(x="f[3]")} AS clean
FROM (SELECT line_id, {_SPLIT_LINE} AS f FROM corpus_lines)
WHERE len(f) >= 3
"""

CONVERT_DELIMITED_CORPUS_SQL = f"""
SELECT line_id, f[1] AS doc_id,
       CASE WHEN f[2] IN ('positive', 'negative') THEN f[2] END AS topic,
       {_CLEAN.format(x="f[3]")} AS body
FROM (SELECT line_id, {_SPLIT_LINE} AS f FROM corpus_lines)
WHERE len(f) >= 3
"""

CORPUS_VALIDATION_REPORT_SQL = f"""
SELECT file_name, status, count(*) AS n
FROM (
  SELECT file_name,
         CASE WHEN len(f) < 3 THEN 'few_fields'
              WHEN f[2] NOT IN ('positive', 'negative') THEN 'other_label'
              WHEN {_CLEAN.format(x="f[3]")} = '' THEN 'empty_text'
              WHEN len(f) > 3 THEN 'extra_fields'
              ELSE 'ok' END AS status
  FROM (SELECT file_name, {_SPLIT_LINE} AS f FROM corpus_lines)
)
GROUP BY file_name, status
"""
