"""Jobs around the serving stream: classify, count in windows, report.

Each job trains the model on the XML corpus once, runs the serving stream
over the record stream until it has caught up, and returns what the stream
wrote, read back from its folders.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators import stream_stats as ST
from moodflow.operators import windows as W
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.plans import common as P
from moodflow.plans.ingest_jobs import publish
from moodflow.session import run_folder
from moodflow.sources import records as R
from moodflow.streaming import serving as SV
from moodflow.streaming.backfill import relabel_since
from moodflow.streaming.replay import deliver

KEY = list(R.MESSAGE_KEY)
# When the model trained on the delimited corpus takes over from that of the XML corpus.
MODEL_CHANGE = dt.datetime(2014, 11, 11, 11)


def serving_layout(run: str) -> SV.ServingLayout:
    return SV.ServingLayout(os.path.join(run, "serving"))


def serve(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    run: str | None = None,
    console: bool = True,
    outputs: tuple[str, ...] = SV.OUTPUTS,
    tables: SV.ServingTables | None = None,
) -> SV.ServingLayout:
    """Train once, then serve the record stream at ``source`` until caught up.

    The layout lies under ``run``; ``tables`` are its tables, for a caller
    that goes on to rewrite them.
    """
    model = P.fit_xml_model(spark, root)
    layout = serving_layout(run or run_folder(spark, "serve"))
    stream = R.read_records(spark, source or P.table_path(root, "stream_records"), streaming=True)
    query = SV.start_serving(
        stream, model, layout, trigger={"availableNow": True}, console=console, outputs=outputs, tables=tables
    )
    SV.run_until_caught_up(query)
    return layout


def serve_sentiment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ranked label counts per 60-second window sliding every 10 seconds."""
    return SV.read_window_counts(spark, serve(spark, root).windows)


def rank_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return serve_sentiment_windows(spark, root)


def sliding_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return serve_sentiment_windows(spark, root).drop("rank")


def write_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The window folders' ``(n,label)`` lines read back."""
    return SV.read_window_lines(spark, serve(spark, root).windows)


def preview_window_counts(spark: SparkSession, root: str, n_rows: int = SV.PREVIEW_ROWS) -> DataFrame:
    """The leading ranked rows of each window, as printed per batch."""
    return serve_sentiment_windows(spark, root).where(F.col("rank") <= n_rows)


def window_label_share(spark: SparkSession, root: str) -> DataFrame:
    counts = serve_sentiment_windows(spark, root)
    return W.window_label_share(counts).select("window_start", "label", "n", "total", "share")


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return SV.read_messages(spark, serve(spark, root, outputs=("messages",)).messages)


def classify_stream(spark: SparkSession, root: str) -> DataFrame:
    return _archive(spark, root).select(*KEY, "ts", "content", "label")


def archive_classified_messages(spark: SparkSession, root: str) -> DataFrame:
    return _archive(spark, root).select(*KEY, "ts", "minute", "content", "label")


def stream_label_totals(spark: SparkSession, root: str) -> DataFrame:
    msgs = _archive(spark, root)
    total = msgs.select(F.count(F.lit(1))).scalar()
    return msgs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("share", F.col("n") / total)


def batch_label_counts(spark: SparkSession, root: str) -> DataFrame:
    msgs = _archive(spark, root)
    return W.pane_counts(msgs, ["label"]).select(
        F.col("pane_start").alias("batch_start"), "label", F.col("n").cast("long").alias("n")
    )


def sentiment_by_created_minute(spark: SparkSession, root: str) -> DataFrame:
    msgs = _archive(spark, root).withColumn("minute", F.substring("time", 1, 5))
    return msgs.groupBy("year", "month", "date", "minute", "label").agg(F.count(F.lit(1)).alias("n"))


def end_to_end_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the status sample, publish envelopes, then serve windows from them."""
    run = run_folder(spark, "end-to-end")
    sink = publish(spark, root, run)
    layout = serve(spark, root, source=sink, run=run)
    return SV.read_window_counts(spark, layout.windows)


def _served_in_parts(spark: SparkSession, root: str, run: str, **options):
    """Serve the record stream in several deliveries from one checkpoint; yields after each."""
    bundle = os.path.join(run, "bundle")
    P.fit_xml_model(spark, root).save(bundle)
    source = os.path.join(run, "source")
    for i in deliver(spark, P.table_path(root, "stream_records"), source):
        stream = R.read_records(spark, source, streaming=True)
        model = SentimentModel.load(spark, bundle)
        SV.run_until_caught_up(
            SV.start_serving(stream, model, serving_layout(run), {"availableNow": True}, console=False, **options)
        )
        yield i


def restart_serving_from_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Stop the serving stream part-way and resume it, several times; the windows are those of one run."""
    run = run_folder(spark, "restart")
    for _ in _served_in_parts(spark, root, run):
        pass
    return SV.read_window_counts(spark, serving_layout(run).windows)


def compact_message_archive(spark: SparkSession, root: str) -> DataFrame:
    """Serve in several batches, merge what they wrote after each, and read the archive back.

    Besides the messages, the quarantine, the pane counts and the record keys
    are merged.  ``file`` is the data file that holds the row.
    """
    run = run_folder(spark, "compact")
    tables = SV.ServingTables(serving_layout(run))
    for _ in _served_in_parts(spark, root, run, tables=tables):
        tables.compact(spark)
    tables.remove_replaced(spark)
    return SV.read_messages(spark, serving_layout(run).messages).select(*KEY, "ts", "minute", "content", "label", "file")


def reconcile_stream_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per shard and hour, whether each line of the stream is in the archive or the quarantine, once."""
    run = run_folder(spark, "reconcile")
    tables = SV.ServingTables(serving_layout(run))
    serve(spark, root, run=run, outputs=("quarantine", "messages"), tables=tables)
    records = R.read_records(spark, P.table_path(root, "stream_records"))
    return ST.delivery_balance(records, tables.messages.read(spark), tables.quarantine.read(spark))


def backfill_new_model(spark: SparkSession, root: str, since: dt.datetime = MODEL_CHANGE) -> DataFrame:
    """Served window counts after a change of model that holds from ``since`` (UTC) on.

    The whole stream is served with the model of the XML corpus.  Then the
    one of the delimited corpus relabels the later messages and corrects the
    counts.
    """
    run = run_folder(spark, "backfill")
    tables = SV.ServingTables(serving_layout(run))
    layout = serve(spark, root, run=run, outputs=("messages", "windows"), console=False, tables=tables)
    relabel_since(spark, tables, layout, P.fit_delimited_model(spark, root), since, version=1)
    return SV.read_window_counts(spark, layout.windows)


def sentiment_shift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each label's share of every window against the ten minutes before, with an alert where it rose well above."""
    return SV.read_alerts(spark, serve(spark, root, outputs=("alerts",)).alerts)


def _hour(ts):
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600).alias("hour")


def label_share_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Label shares per shard and hour, beside those of all shards and the weight of the shard's top partition key.

    A share that differs only on a shard ruled by one key points to a skewed
    producer, not to a change in sentiment.
    """
    keys = P.records(spark, root, "partition_key")
    messages = _archive(spark, root).select("shard_id", "seq_no", "label", _hour(F.col("ts")))
    counts = messages.join(keys, ["shard_id", "seq_no"]).groupBy("shard_id", "hour", "label", "partition_key").count()
    place, n = ["shard_id", "hour"], F.sum("count").alias("n")
    top = counts.groupBy(*place, "partition_key").agg(n).groupBy(*place).agg(F.max("n").alias("top"), F.sum("n").alias("total"))
    labels = counts.groupBy(*place, "label").agg(n).join(top, place)
    everywhere = counts.groupBy("hour", "label").agg(n)
    in_hour = F.sum("n").over(Window.partitionBy("hour"))  # a row for each label
    everywhere = everywhere.select("hour", "label", (F.col("n") / in_hour).alias("hour_share"))
    return labels.join(everywhere, ["hour", "label"]).select(
        *place, "label", "n", "total", (F.col("n") / F.col("total")).alias("share"), "hour_share",
        (F.col("top") / F.col("total")).alias("top_key_share"),
    )


def hashtags(content):
    """The different hashtags in a text, in lower case; one needs a letter."""
    found = F.regexp_extract_all(content, F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(F.filter(found, lambda tag: tag.rlike(r"\p{L}")), F.lower))


def sentiment_by_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Messages per hour, hashtag and label, with the label's share among the hour's messages with that hashtag."""
    tags = _archive(spark, root).select(_hour(F.col("ts")), "label", F.explode(hashtags(F.col("content"))).alias("hashtag"))
    counts = tags.groupBy("hour", "hashtag", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("hour", "hashtag"))  # a row for each label
    return counts.withColumn("total", total).withColumn("share", F.col("n") / F.col("total"))


def explain_sentiment_change(spark: SparkSession, root: str) -> DataFrame:
    """The pull of every term on the share of positive messages, per ten minutes and in the ten before."""
    return ST.term_pulls(_archive(spark, root).withColumn("terms", analyze(F.col("content"))), "positive")
