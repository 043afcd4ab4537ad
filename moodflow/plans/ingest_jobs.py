"""Jobs over the raw status sample: parsing, filtering and publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import json_fields as J
from moodflow.plans import common as P
from moodflow.session import run_folder
from moodflow.sources import records as R
from moodflow.sources import statuses as S
from moodflow.streaming import ingest as I
from moodflow.streaming.serving import run_until_caught_up


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_statuses(P.status_lines(spark, root))


def scan_statuses(spark: SparkSession, root: str) -> DataFrame:
    return _scanned(spark, root).select("line_id", "received_at", "lang", "text", "created_at")


def filter_statuses(spark: SparkSession, root: str) -> DataFrame:
    return S.filter_statuses(_scanned(spark, root)).select("line_id", "lang", "text", "created_at")


def split_created_at(spark: SparkSession, root: str) -> DataFrame:
    rows = _scanned(spark, root).where(F.col("created_at").isNotNull())
    return S.with_created_parts(rows).select("line_id", "created_at", "year", "month", "date", "time")


def project_envelope(spark: SparkSession, root: str) -> DataFrame:
    env = S.project_envelope(S.filter_statuses(_scanned(spark, root)))
    return env.select("line_id", *J.ENVELOPE_FIELDS)


def encode_envelope(spark: SparkSession, root: str) -> DataFrame:
    return P.ingested(spark, root).select("line_id", "envelope")


def status_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Status lines per ingestion outcome: ``reason, n``."""
    scored = S.with_outcome(P.status_lines(spark, root))
    return scored.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def status_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Parsed statuses with text per language code: ``lang, n, kept``."""
    rows = _scanned(spark, root).where(F.col("text").isNotNull())
    return rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "kept", F.coalesce(F.col("lang") == "en", F.lit(False))
    )


def publish(spark: SparkSession, root: str, run: str, key: str = "one") -> str:
    """Run the ingest stream over the status sample into ``run``; return the sink path."""
    sink = os.path.join(run, "records")
    shards = R.open_shards(P.table(spark, root, "stream_shards"))
    lines = I.read_status_lines(spark, P.table_path(root, "status_lines"))
    q = I.start_ingest(lines, sink, os.path.join(run, "ingest-checkpoint"), shards, key, {"availableNow": True})
    run_until_caught_up(q)
    return sink


def ingest_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Publish envelopes of English statuses; return what the sink holds."""
    sink = publish(spark, root, run_folder(spark, "ingest"))
    pub = I.read_published(spark, sink)
    return pub.select(
        F.col("seq_no").alias("line_id"), *J.ENVELOPE_FIELDS, F.col("payload").alias("envelope")
    )


def publish_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Publish envelopes under partition key ``one``; return ``partition_key, payload``."""
    sink = publish(spark, root, run_folder(spark, "publish"))
    return I.read_published(spark, sink).select("partition_key", "payload")


# Equivalent SQL (DuckDB, tables as views under their names) for the jobs above
# whose results plain SQL can state.
_STATUS_FIELDS = """
  SELECT line_id, received_at,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
         CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
         CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END AS created_at
  FROM (SELECT line_id, timezone('UTC', received_at) AS received_at,
               CASE WHEN json_valid(line) THEN line END AS j
        FROM status_lines)
"""

SCAN_STATUSES_SQL = f"""
SELECT line_id, received_at, lang, text, created_at FROM ({_STATUS_FIELDS}) WHERE is_object
"""

FILTER_STATUSES_SQL = f"""
SELECT line_id, lang, text, created_at FROM ({_STATUS_FIELDS})
WHERE is_object AND lang = 'en' AND text IS NOT NULL
"""

SPLIT_CREATED_AT_SQL = f"""
SELECT line_id, created_at,
       CASE WHEN len(p) >= 6 THEN p[6] END AS year,
       CASE WHEN len(p) >= 6 THEN p[2] END AS month,
       CASE WHEN len(p) >= 6 THEN p[3] END AS date,
       CASE WHEN len(p) >= 6 THEN p[4] END AS time
FROM (SELECT line_id, created_at, string_split(created_at, ' ') AS p FROM ({_STATUS_FIELDS})
      WHERE is_object AND created_at IS NOT NULL)
"""

PROJECT_ENVELOPE_SQL = f"""
SELECT line_id, replace(text, chr(10), '') AS content, p[6] AS year, p[2] AS month, p[3] AS date, p[4] AS time
FROM (SELECT line_id, text, string_split(created_at, ' ') AS p FROM ({_STATUS_FIELDS})
      WHERE is_object AND lang = 'en' AND text IS NOT NULL)
WHERE len(p) >= 6
"""

STATUS_REJECTS_SQL = f"""
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN NOT is_object THEN 'not_json'
              WHEN lang IS NULL OR lang <> 'en' THEN 'not_english'
              WHEN text IS NULL THEN 'no_text'
              WHEN created_at IS NULL OR len(string_split(created_at, ' ')) < 6 THEN 'bad_created_at'
              ELSE 'accepted' END AS reason
  FROM ({_STATUS_FIELDS})
) GROUP BY reason
"""

STATUS_LANGUAGE_MIX_SQL = f"""
SELECT lang, count(*) AS n, coalesce(lang = 'en', false) AS kept
FROM ({_STATUS_FIELDS}) WHERE is_object AND text IS NOT NULL GROUP BY lang
"""
