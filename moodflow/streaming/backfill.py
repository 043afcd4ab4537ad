"""Stored labels and served counts corrected after a change of model.

Messages served before the change carry the old model's labels, and so do the
counts.  From a given moment on the stored messages are labelled anew, and
the pane counts and windows that hold any of them are counted again.  What
lies before the moment keeps its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import windows as W
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.streaming import serving as SV

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def relabel_since(
    spark: SparkSession,
    tables: SV.ServingTables,
    layout: SV.ServingLayout,
    model: SentimentModel,
    since: dt.datetime,
    version: int | None = None,
    upto: int | None = None,
    window: str = W.WINDOW,
    slide: str = W.SLIDE,
) -> None:
    """Label every stored message from ``since`` (UTC) on with ``model``, and correct the served counts.

    To be called between two batches of the stream, or after the last.
    ``upto`` is the last finished batch, by default the last that was served
    through ``tables``.  A second call changes no label and no count; so does one after a call that
    stopped half-way.  A window that reaches over the moment counts labels of
    both models.
    """
    upto = tables.finished if upto is None else upto
    micros = (since.replace(tzinfo=dt.timezone.utc) - _EPOCH) // dt.timedelta(microseconds=1)
    moment = F.timestamp_micros(F.lit(micros))
    first_pane = F.timestamp_micros(F.lit(micros - micros % (W.duration_seconds(slide) * 1_000_000)))

    def relabel(rows: DataFrame) -> DataFrame:
        # A part also holds messages from before the moment in its minute.
        later = SV.classify_messages(rows.where(F.col("ts") >= moment).drop("label"), model)
        later = later.withColumn("model_version", F.lit(version).cast("long"))
        return rows.where(F.col("ts") < moment).unionByName(later)

    minute = SV.utc_minute_text(moment, spark)
    try:
        tables.messages.rewrite(spark, upto, relabel, where=F.col("minute") >= minute)
    finally:
        model.forget_words()

    minutes = F.col("minute") >= SV.utc_minute_text(first_pane, spark)
    messages = tables.messages.read(spark).where(minutes & (F.col("ts") >= first_pane))

    def recount(rows: DataFrame) -> DataFrame:
        counted = W.pane_counts(messages, ["label"], "ts", slide)
        counted = counted.withColumn("hour", SV.epoch_hour(F.col("pane_start")))
        kept = rows.where(F.col("pane_start") < first_pane)
        return kept.unionByName(counted.withColumn("batch_id", F.lit(upto).cast("long")))

    tables.panes.rewrite(spark, upto, recount, where=F.col("pane_start") >= first_pane)

    panes = tables.panes.read(spark).where(F.col("pane_start") >= first_pane)
    touched = panes.select(F.explode(W.windows_of_pane(F.col("pane_start"), window, slide)).alias("window_start")).distinct()
    SV.refresh_windows(spark, tables, layout.windows, touched, window, slide).unpersist()
