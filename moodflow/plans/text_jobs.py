"""Jobs showing each step of the text analysis over the XML corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import text as T
from moodflow.plans import common as P


def _bodies(spark: SparkSession, root: str) -> DataFrame:
    return P.xml_documents(spark, root)


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return _bodies(spark, root).select("file_id", "record_no", T.tokenize_words(F.col("body")).alias("tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    tokens = T.remove_stopwords(T.tokenize_words(F.col("body")))
    return _bodies(spark, root).select("file_id", "record_no", tokens.alias("tokens"))


def stem_terms(spark: SparkSession, root: str) -> DataFrame:
    tokens = T.remove_stopwords(T.tokenize_words(F.col("body")))
    return _bodies(spark, root).select("file_id", "record_no", T.stem_terms(tokens).alias("terms"))


def drop_numeric_terms(spark: SparkSession, root: str) -> DataFrame:
    tokens = T.remove_stopwords(T.tokenize_words(F.col("body")))
    terms = T.drop_numeric_terms(T.stem_terms(tokens))
    return _bodies(spark, root).select("file_id", "record_no", terms.alias("terms"))


def analyze_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = _bodies(spark, root)
    return docs.select("file_id", "record_no", "doc_id", "labels", T.analyze(F.col("body")).alias("terms"))
