"""The sharded record stream.

A record is ``shard_id, seq_no, partition_key, arrival_ts, data``, where
``data`` holds one or more envelope JSON lines separated by line feeds.  A
record may be delivered more than once; copies are identical, so a record is
identified by ``(shard_id, seq_no)``.

The stream is read with Spark's file source from a folder of parquet record
files (the stand-in for a shard reader), so the read position lives in the
query checkpoint.  Every function here also accepts a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from moodflow.functions import json_fields as J

RECORD_SCHEMA = StructType(
    [
        StructField("seq_no", LongType()),
        StructField("shard_id", StringType()),
        StructField("partition_key", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("data", BinaryType()),
    ]
)
RECORD_KEY = ("shard_id", "seq_no")
MESSAGE_KEY = ("shard_id", "seq_no", "line_no")

_ASCII_BLANK = r"^[ \t\n\x0B\f\r]*\z"


def _file_source(spark: SparkSession, reader, path: str):
    """Point a reader at ``path``; a single file is read through its folder."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(found) and store.getFileStatus(found).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_records(
    spark: SparkSession,
    path: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The record stream, batch or streaming, in the record schema.

    By default records are parquet files under ``path`` (a file or folder).
    With ``format="kafka"`` the stream comes from a Kafka source configured
    by ``options`` (bootstrap servers, topic, starting offsets) and is mapped
    by :func:`records_from_kafka`.
    """
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        return records_from_kafka(reader.format("kafka").options(**(options or {})).load())
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.schema(RECORD_SCHEMA)
    if options:
        reader = reader.options(**options)
    return _file_source(spark, reader, path)


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Kafka rows (``key, value, topic, partition, offset, timestamp``) as records.

    A topic partition plays the part of a shard and its offset the sequence
    number; the record key is the partition key.
    """
    return df.select(
        F.col("offset").cast("long").alias("seq_no"),
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string")).alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").alias("data"),
    )


def records_to_kafka(records: DataFrame) -> DataFrame:
    """Records as the ``key, value`` rows a Kafka sink writes."""
    return records.select(F.col("partition_key").alias("key"), F.col("data").alias("value"))


def delivered_once(records: DataFrame) -> DataFrame:
    """One row per ``(shard_id, seq_no)``; copies of a record are dropped.

    For batch data.  A stream goes through
    :func:`moodflow.streaming.delivery.for_each_delivery`.  Copies are brought
    together first: payloads would otherwise be sorted before the shuffle and
    again after it.
    """
    return records.repartition(*RECORD_KEY).dropDuplicates(list(RECORD_KEY))


def as_stream_rows(records: DataFrame) -> DataFrame:
    """``shard, seq_no, ts, data`` as the record reader exposes them."""
    return records.select(
        F.col("shard_id").alias("shard"), "seq_no", F.col("arrival_ts").alias("ts"), "data"
    )


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """Merge per-shard streams, keeping every row."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def per_shard_streams(spark: SparkSession, path: str, shard_ids: list[str]) -> list[DataFrame]:
    """One streaming source per shard, each reading only its shard's records."""
    return [
        read_records(spark, path, streaming=True).where(F.col("shard_id") == F.lit(s)) for s in shard_ids
    ]


def payload_text(data) -> F.Column:
    """Payload bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def split_records(records: DataFrame) -> DataFrame:
    """One row per non-blank payload line: ``shard_id, seq_no, line_no, ts, line``.

    ``line_no`` is the 1-based position among all pieces of the payload,
    blank ones counted.
    """
    pieces = records.select(
        "shard_id",
        "seq_no",
        F.col("arrival_ts").alias("ts"),
        F.posexplode(F.split(payload_text(F.col("data")), "\n", -1)).alias("pos", "line"),
    )
    return pieces.where(~F.col("line").rlike(_ASCII_BLANK)).select(
        "shard_id", "seq_no", (F.col("pos") + 1).cast("int").alias("line_no"), "ts", "line"
    )


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Add ``content, year, month, date, time`` parsed from each line.

    ``content`` is null for lines that carry no readable content; such lines
    are the stream's quarantine.
    """
    fields = [J.envelope_field(F.col("_obj"), f, F.col("line")).alias(f) for f in J.ENVELOPE_FIELDS]
    return J.with_object(lines).select(*lines.columns, *fields)


def parse_content(lines: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Messages: lines with readable content, ``line`` replaced by ``content``.

    With an observation, all lines and the dropped ones are counted as they pass.
    """
    parsed = parse_envelopes(lines)
    if observation is not None:
        dropped = F.count(F.when(F.col("content").isNull(), 1)).alias("dropped_lines")
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("lines"), dropped)
    return parsed.where(F.col("content").isNotNull()).drop("line")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines without readable content: ``shard_id, seq_no, line_no, line``."""
    return parse_envelopes(lines).where(F.col("content").isNull()).select(
        "shard_id", "seq_no", "line_no", "line"
    )


def shard_for_key(partition_key, shards: list[tuple[str, int, int]]):
    """Column choosing the shard whose hash-key range holds MD5(partition_key).

    ``shards`` lists ``(shard_id, start, end)`` of open shards, with the
    inclusive 128-bit range as integers.  Ranges are compared as zero-padded
    hexadecimal strings, which order like the numbers they encode.
    """
    h = F.md5(partition_key)
    out = None
    for shard_id, start, end in shards:
        cond = (h >= F.lit(f"{start:032x}")) & (h <= F.lit(f"{end:032x}"))
        out = F.when(cond, F.lit(shard_id)) if out is None else out.when(cond, F.lit(shard_id))
    return out if out is not None else F.lit(None).cast("string")


def open_shards(shards: DataFrame) -> list[tuple[str, int, int]]:
    """Open shards of a shard table as ``(shard_id, start, end)``.

    A shard table lists the shards of one stream, a handful of rows.
    """
    rows = shards.where(F.col("closed_at").isNull()).select(
        "shard_id", "starting_hash_key", "ending_hash_key"
    ).collect()
    return [(r[0], int(r[1]), int(r[2])) for r in rows]


def envelope_records(envelopes: DataFrame, shards: list[tuple[str, int, int]], key: str = "one") -> DataFrame:
    """Envelope rows (``seq_no, arrival_ts, envelope``) as stream records.

    Every record goes under partition key ``key`` and the shard its hash
    selects; the payload is the envelope's UTF-8 bytes.
    """
    return envelopes.select(
        "seq_no",
        shard_for_key(F.lit(key), shards).alias("shard_id"),
        F.lit(key).alias("partition_key"),
        "arrival_ts",
        F.encode(F.col("envelope"), "UTF-8").alias("data"),
    )
