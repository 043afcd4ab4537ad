"""Each record of a stream once, however late it or its copies arrive.

A stream may deliver a record again at any time.  State in the stream would
have to keep every key for ever, or forget some and lose or repeat records.
Instead the keys of all records seen are stored by their minute of arrival.
Copies of a record share that minute, so a micro-batch is compared only with
the stored keys of its own minutes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.session import no_rows
from moodflow.sources.records import RECORD_KEY, delivered_once
from moodflow.streaming.live_table import LiveTable
from moodflow.streaming.versions import path_exists


def key_table(path: str) -> LiveTable:
    """The table of record keys under ``path``, by minute of arrival since the epoch."""
    return LiveTable(path, "shard_id string, seq_no bigint", "minute")


def for_each_delivery(batch: DataFrame, batch_id: int, seen: LiveTable, work: Callable[[DataFrame], None]) -> None:
    """Call ``work`` with the records of a micro-batch that no earlier batch had.

    Their keys are stored in ``seen``.  A replayed batch ignores what it
    stored itself, so it gets the same records again.
    """
    spark = batch.sparkSession
    minute = F.floor(F.unix_seconds("arrival_ts") / 60).cast("long")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A live batch spans a minute or two, a backlog as many as it is long.
        minutes = sorted(r[0] for r in batch.select(minute.alias("m")).where("m is not null").distinct().collect())
        records = delivered_once(batch)
        earlier = seen.read(spark, minutes).where(F.col("batch_id") < batch_id).select(*RECORD_KEY)
        records = records.join(earlier, list(RECORD_KEY), "left_anti")
        seen.append(records.select(*RECORD_KEY, minute.alias("minute")), batch_id)
        work(records)
    finally:
        batch.unpersist()


def write_deliveries(stream: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``transform`` of each delivered record under ``folder`` until caught up, and read it back."""
    spark, sink = stream.sparkSession, os.path.join(folder, "sink")
    seen = key_table(os.path.join(folder, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(records: DataFrame) -> None:
            rows = transform(records).withColumn("batch_id", F.lit(batch_id))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)

        for_each_delivery(batch, batch_id, seen, write)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = transform(no_rows(spark, stream.schema)).schema
    if not path_exists(spark, sink):
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.names)
