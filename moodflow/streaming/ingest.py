"""The ingest stream: raw status lines to envelope records on the record stream.

Status lines are read as a stream, parsed, filtered to English statuses with
text and a full creation string, projected to five-field envelopes and
appended as records under one partition key.  The sink is Spark's file sink
partitioned by shard, whose commit log makes every line publish exactly
once across restarts.  Rejected lines are dropped without failing the batch
and counted in the query's observed metrics (``ingest_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from moodflow.functions import json_fields as J
from moodflow.sources import records as R
from moodflow.sources import statuses as S

STATUS_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)


def read_status_lines(spark: SparkSession, path: str, streaming: bool = True) -> DataFrame:
    """Status lines (``line_id, received_at, line``) from parquet, as a stream by default."""
    reader = spark.readStream if streaming else spark.read
    return R._file_source(spark, reader.schema(STATUS_LINE_SCHEMA), path)


def count_outcomes(scored: DataFrame, name: str = "ingest_counts") -> DataFrame:
    """Attach observed metrics to lines with outcomes: read, accepted, rejected."""
    return scored.observe(
        name,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("reason") != "accepted", 1)).alias("rejected"),
    )


def envelopes_as_records(envelopes: DataFrame, shards: list[tuple[str, int, int]], key: str = "one") -> DataFrame:
    """Envelope rows to records: ``seq_no`` from the line id, arrival at receipt."""
    return R.envelope_records(
        envelopes.select(
            F.col("line_id").alias("seq_no"), F.col("received_at").alias("arrival_ts"), "envelope"
        ),
        shards,
        key,
    )


def start_ingest(
    lines: DataFrame,
    sink_path: str | None,
    checkpoint: str,
    shards: list[tuple[str, int, int]],
    key: str = "one",
    trigger: dict | None = None,
    format: str = "parquet",
    options: dict | None = None,
) -> StreamingQuery:
    """Start publishing the envelopes of streaming status ``lines``.

    By default records go to a parquet folder ``sink_path`` partitioned by
    shard; with ``format="kafka"`` they go to the Kafka topic named in
    ``options``, keyed by the partition key (Kafka then picks the partition).
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    scored = count_outcomes(S.with_outcome(lines))
    recs = envelopes_as_records(S.accepted_envelopes(scored), shards, key)
    if format == "kafka":
        writer = R.records_to_kafka(recs).writeStream.format("kafka").options(**(options or {}))
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    return (
        recs.writeStream.format(format)
        .options(**(options or {}))
        .partitionBy("shard_id")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink_path)
    )


def read_published(spark: SparkSession, sink_path: str) -> DataFrame:
    """Records committed to a sink folder, with the payload as text and its fields."""
    recs = spark.read.parquet(sink_path)
    payload = F.col("data").cast("string")
    env = J.parse_envelope(payload)
    return recs.select(
        "shard_id", "seq_no", "partition_key", "arrival_ts",
        payload.alias("payload"),
        *[env[f].alias(f) for f in J.ENVELOPE_FIELDS],
    )
