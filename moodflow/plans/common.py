"""Table loading and the inputs shared by many jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators.labels import filter_labels, primary_label
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.session import configure, run_folder
from moodflow.sources import corpus as C
from moodflow.sources import records as R
from moodflow.sources import statuses as S


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` so per-row work runs on every core.

    Later groupings and windows keyed by a superset of ``keys`` then need no
    further shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# XML corpus -------------------------------------------------------------------
def xml_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    return C.select_corpus_files(table(spark, root, "xml_files"))


def parsed_xml_records(spark: SparkSession, root: str) -> DataFrame:
    """Every TWEET record of the XML corpus, parsed, malformed ones marked."""
    return C.parse_records(spread(C.xml_records(xml_corpus_files(spark, root)), "file_id", "record_no"))


def xml_documents(spark: SparkSession, root: str, keep_split: bool = False) -> DataFrame:
    """Well-formed TWEET records of the XML corpus, one row per record."""
    return C.well_formed(parsed_xml_records(spark, root), keep_split)


def labelled_documents(spark: SparkSession, root: str, keep_split: bool = False) -> DataFrame:
    return filter_labels(xml_documents(spark, root, keep_split))


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled documents to training rows with their first label and terms."""
    return primary_label(docs).withColumn("terms", analyze(F.col("body")))


def xml_training_rows(spark: SparkSession, root: str, keep_split: bool = False) -> DataFrame:
    return training_rows(labelled_documents(spark, root, keep_split))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a run folder and read back, so that what it was made from can be released."""
    path = os.path.join(run_folder(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_training_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Analysed training rows written once, for jobs that go over them several times."""
    return stored(training_rows(docs), "training-rows")


def stored_model(spark: SparkSession, docs: DataFrame, path: str) -> SentimentModel:
    """Fit a model on labelled documents, write its bundle and load it back.

    The documents are written first: fitting goes over them twice, and they take
    longer to parse than to read.
    """
    docs = stored(docs, "labelled-documents")
    model = SentimentModel.fit(training_rows(docs), label_docs=docs)
    model.save(path)
    model.release()
    return SentimentModel.load(spark, path)


def fit_xml_model(spark: SparkSession, root: str) -> SentimentModel:
    """Fit the model on the XML corpus, write the bundle and load it back."""
    return stored_model(spark, labelled_documents(spark, root), os.path.join(run_folder(spark, "model"), "bundle"))


def fit_delimited_model(spark: SparkSession, root: str) -> SentimentModel:
    """Convert the delimited corpus to XML, fit the model on those files, write the bundle and load it back."""
    run = run_folder(spark, "delimited-model")
    xml_path = os.path.join(run, "xml")
    C.write_xml_corpus(C.to_tweet_rows(delimited_corpus(spark, root)), xml_path)
    docs = C.scan_xml_folder(spark, xml_path)
    labelled = spread(docs.where(F.size("labels") > 0), "file_id", "record_no")
    return stored_model(spark, labelled, os.path.join(run, "bundle"))


# Delimited corpus ---------------------------------------------------------------
def delimited_corpus(spark: SparkSession, root: str, observation=None) -> DataFrame:
    lines = table(spark, root, "corpus_lines").select("line_id", "line")
    return C.scan_delimited_corpus(lines, observation=observation)


# Statuses ---------------------------------------------------------------------------
def status_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "status_lines").select("line_id", "received_at", "line")


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """Envelope rows of every accepted status line, with ``received_at``."""
    return S.ingest(status_lines(spark, root))


# Record stream (batch view) ------------------------------------------------------------
def records(spark: SparkSession, root: str, *columns) -> DataFrame:
    """Each delivered record once (batch read).

    With ``columns`` only the record key and those columns (names or
    expressions) are read and shuffled; copies of a record are identical, so
    deduplicating the projection is exact and the payload bytes stay behind
    when they are not needed.
    """
    configure(spark)
    recs = R.read_records(spark, table_path(root, "stream_records"))
    if not columns:
        return R.delivered_once(recs)
    return recs.select(*R.RECORD_KEY, *columns).distinct()


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.split_records(records(spark, root))


def messages(spark: SparkSession, root: str, observation=None) -> DataFrame:
    """Every message on the stream with its envelope fields (batch read)."""
    return R.parse_content(stream_lines(spark, root), observation)
