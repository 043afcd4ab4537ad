"""The serving stream: classify every message and report sliding-window counts.

Layout of a serving folder::

    checkpoint/                stream checkpoint (read position)
    seen/                      keys of the records served so far, by minute
    messages/                  every classified message (the archive), by minute
    quarantine/                lines without readable content, by hour
    panes/                     messages per 10-second pane and label, by hour
    alerts/hour=…/             how labels' shares shift from window to window (if asked for)
    windows/window_end_ms=…/   one text file of ``(n,label)`` lines per window

The tables from seen/ to panes/ are live tables
(:mod:`moodflow.streaming.live_table`), to which every batch adds small files;
:meth:`ServingTables.compact` merges them.  Hours count from the epoch.

Records are read as a stream and copies of a record are dropped, however late
they come (:mod:`moodflow.streaming.delivery`).  Each micro-batch is then classified with ordinary batch
operators inside ``foreachBatch``: the model is a set of tables joined to the
message terms, never an object on the driver.  A replayed batch replaces what
it wrote before.  Window counts are rebuilt from
the pane counts of all batches for just the windows the batch touched, so a
record arriving out of time order, or a stream cut into batches differently,
gives the same counts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators import windows as W
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.session import no_rows
from moodflow.sources import records as R
from moodflow.streaming.delivery import for_each_delivery, key_table
from moodflow.streaming.live_table import LiveTable, write_partitions
from moodflow.streaming.versions import path_exists

PREVIEW_ROWS = 10
# What a serving stream writes; a caller that needs less names less.  There is also "alerts".
OUTPUTS = ("quarantine", "messages", "windows")


def utc_minute_text(ts, spark: SparkSession):
    """``yyyy-MM-dd HH:mm:ss`` of the UTC minute holding ``ts``, whatever the session time zone."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    utc_wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(F.date_trunc("minute", utc_wall), "yyyy-MM-dd HH:mm:ss")


def epoch_hour(ts):
    """Whole hours since the epoch: a folder name that no time zone setting changes."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


@dataclass(frozen=True)
class ServingLayout:
    """Folders of one serving deployment, all under ``root``."""

    root: str

    def _p(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self._p("checkpoint")

    @property
    def seen(self) -> str:
        return self._p("seen")

    @property
    def messages(self) -> str:
        return self._p("messages")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def panes(self) -> str:
        return self._p("panes")

    @property
    def windows(self) -> str:
        return self._p("windows")

    @property
    def alerts(self) -> str:
        return self._p("alerts")


# Data columns of the archive; ``minute`` is the part.
MESSAGE_COLUMNS = (
    "shard_id string, seq_no bigint, line_no int, ts timestamp, content string, label string, "
    "year string, month string, date string, time string, model_version bigint"
)


class ServingTables:
    """The live tables of one serving deployment."""

    def __init__(self, layout: ServingLayout):
        self.seen = key_table(layout.seen)
        self.messages = message_table(layout.messages)
        self.quarantine = LiveTable(
            layout.quarantine, "shard_id string, seq_no bigint, line_no int, ts timestamp, line string", "hour"
        )
        self.panes = LiveTable(layout.panes, "pane_start timestamp, label string, n bigint", "hour")
        # The last batch that wrote everything it has to write.
        self.finished = -1

    def compact(self, spark: SparkSession, upto: int | None = None) -> int:
        """Merge the files of all batches up to ``upto``, by default the last one finished here.

        Rows stay as they are, and readers see each once throughout.  Returns
        the number of rewritten parts.  The files replaced stay until
        :meth:`remove_replaced`.
        """
        upto = self.finished if upto is None else upto
        return sum(t.rewrite(spark, upto) for t in (self.seen, self.messages, self.quarantine, self.panes))

    def remove_replaced(self, spark: SparkSession) -> int:
        """Remove the replaced files that were written through this object."""
        return sum(t.remove_replaced(spark) for t in (self.seen, self.messages, self.quarantine, self.panes))


def message_table(path: str) -> LiveTable:
    """The archive of classified messages under ``path``."""
    return LiveTable(path, MESSAGE_COLUMNS, "minute", "string")


def classify_messages(messages: DataFrame, model: SentimentModel) -> DataFrame:
    """Messages (``shard_id, seq_no, line_no, ts, content, …``) with ``label``.

    Call ``model.forget_words()`` when they are stored.
    """
    return model.predict_text(messages, R.MESSAGE_KEY, "content")


def ranked_window_lines(ranked: DataFrame) -> DataFrame:
    """``window_end_ms, rank, line`` for writing window folders."""
    return ranked.select(
        F.unix_millis("window_end").alias("window_end_ms"),
        "rank",
        W.format_count_line(F.col("n"), F.col("label")).alias("line"),
    )


def write_window_folders(ranked: DataFrame, path: str) -> None:
    """Write each window's ``(n,label)`` lines, in rank order, to its own folder.

    A window's rows go to one task and one file; writing a window again
    replaces its folder.  The number of tasks is given, since adaptive
    execution would have one of them write thousands of folders for being small.
    """
    tasks = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        ranked_window_lines(ranked)
        .repartition(tasks, "window_end_ms")
        .sortWithinPartitions("window_end_ms", "rank")
        .select("window_end_ms", "line")
    )
    write_partitions(lines, path, ["window_end_ms"], fmt="text", rebalance=False)


def read_window_lines(spark: SparkSession, path: str) -> DataFrame:
    """Window folders read back: ``window_end_ms, line_no, line``.

    A stream that has not written any window yet reads back as no rows.
    """
    if not path_exists(spark, path):
        return no_rows(spark, "window_end_ms bigint, line_no int, line string")
    files = (
        spark.read.text(path, wholetext=True)
        .select(F.col("window_end_ms").cast("long").alias("window_end_ms"), "value")
    )
    return files.select(
        "window_end_ms", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line")
    ).select("window_end_ms", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_window_counts(spark: SparkSession, path: str, window: str = W.WINDOW) -> DataFrame:
    """Window folders read back as ``window_start, window_end, label, n, rank``."""
    lines = read_window_lines(spark, path)
    end = F.timestamp_millis(F.col("window_end_ms"))
    return lines.select(
        (end - F.expr(f"INTERVAL {W.duration_seconds(window)} SECONDS")).alias("window_start"),
        end.alias("window_end"),
        F.regexp_extract("line", r"^\((\d+),(.*)\)$", 2).alias("label"),
        F.regexp_extract("line", r"^\((\d+),(.*)\)$", 1).cast("long").alias("n"),
        F.col("line_no").alias("rank"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The classified-message archive read back (no rows before the first message)."""
    minute = F.to_timestamp(F.concat("minute", F.lit(" +0000")), "yyyy-MM-dd HH:mm:ss Z")
    return message_table(path).read(spark).withColumn("minute", minute)


def refresh_windows(spark: SparkSession, tables: ServingTables, path: str, touched: DataFrame, window: str, slide: str) -> DataFrame:
    """Count the windows in ``touched`` (``window_start``) anew from all panes and replace their folders.

    Returns their ranked counts, persisted.  Only the hours that the windows
    span are read.
    """
    span = F.expr(f"INTERVAL {W.duration_seconds(window)} SECONDS")
    bounds = touched.agg(F.min("window_start"), F.max("window_start") + span).first()
    spanned = F.sequence(epoch_hour(F.col("window_start")), epoch_hour(F.col("window_start") + span))
    # A number for each hour.
    hours = [r[0] for r in touched.select(F.explode(spanned)).distinct().collect()]
    panes = tables.panes.read(spark, hours).where((F.col("pane_start") >= bounds[0]) & (F.col("pane_start") < bounds[1]))
    counts = W.windows_from_panes(panes.select("pane_start", "label", "n"), ["label"], window, slide)
    ranked = W.rank_window_counts(counts.join(touched, "window_start", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    write_window_folders(ranked, path)
    return ranked


ALERT_COLUMNS = (
    "window_start timestamp, label string, n bigint, total bigint, share double, base_share double, z double, alert boolean"
)


def refresh_alerts(spark: SparkSession, tables: ServingTables, path: str, panes: DataFrame) -> None:
    """Compare the shares anew in all hours whose windows, or the time before them, hold any of ``panes``.

    A late message so revises the alerts of its own window and of those after it.
    """
    before, after = W.duration_seconds(W.WINDOW), W.duration_seconds(W.BASE)
    second = F.unix_seconds("pane_start")
    spanned = F.sequence(F.floor((second - before) / 3600), F.floor((second + after) / 3600))
    # A number for each hour.
    hours = {r[0] for r in panes.select(F.explode(spanned)).distinct().collect()}
    reach = 1 + after // 3600
    read = {h + k for h in hours for k in range(-reach, 2)}
    shifts = W.share_shifts(tables.panes.read(spark, sorted(read)).select("pane_start", "label", "n"))
    shifts = shifts.withColumn("hour", epoch_hour(F.col("window_start"))).where(F.col("hour").isin(sorted(hours)))
    write_partitions(shifts, path, ["hour"])


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The table of shares and alerts read back."""
    if not path_exists(spark, path):
        return no_rows(spark, ALERT_COLUMNS)
    return spark.read.schema(f"{ALERT_COLUMNS}, hour bigint").parquet(path).drop("hour")


class BatchProcessor:
    """The per-micro-batch work of the serving stream (``foreachBatch``).

    ``model`` is a fitted :class:`SentimentModel`, or any object whose
    ``current()`` returns ``(version, model)`` for a model that is refreshed
    while the stream runs.  With ``compact_every`` the files of earlier
    batches are merged before every so many batches; those that one merge
    replaced are removed before the next.
    """

    def __init__(
        self,
        model,
        layout: ServingLayout,
        preview_rows: int = PREVIEW_ROWS,
        console: bool = True,
        window: str = W.WINDOW,
        slide: str = W.SLIDE,
        outputs: tuple[str, ...] = OUTPUTS,
        tables: ServingTables | None = None,
        compact_every: int | None = None,
    ):
        self.outputs = outputs
        self.tables = tables or ServingTables(layout)
        self.compact_every = compact_every
        self.model = model
        self.layout = layout
        self.preview_rows = preview_rows
        self.console = console
        self.window = window
        self.slide = slide

    def _resolve_model(self) -> tuple[int | None, SentimentModel]:
        if isinstance(self.model, SentimentModel):
            return None, self.model
        version, model = self.model.current()
        if model is None:
            raise RuntimeError("no complete model version to serve with yet")
        return version, model

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.tables.remove_replaced(batch.sparkSession)
            self.tables.compact(batch.sparkSession, batch_id - 1)
        for_each_delivery(batch, batch_id, self.tables.seen, lambda records: self._serve(records, batch_id))
        self.tables.finished = batch_id

    def _serve(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = R.parse_envelopes(R.split_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if lines.isEmpty():
                return
            version, model = self._resolve_model()
            if "quarantine" in self.outputs:
                self._quarantine(lines, batch_id)
            messages = lines.where(F.col("content").isNotNull()).drop("line")
            classified = (
                classify_messages(messages, model)
                .withColumn("model_version", F.lit(version).cast("long"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            try:
                if "messages" in self.outputs:
                    self._archive(classified, batch_id)
                if "windows" in self.outputs or "alerts" in self.outputs:
                    self._windows(spark, classified, batch_id)
            finally:
                classified.unpersist()
                model.forget_words()
        finally:
            lines.unpersist()

    def _quarantine(self, lines: DataFrame, batch_id: int) -> None:
        bad = lines.where(F.col("content").isNull())
        hour = epoch_hour(F.col("ts")).alias("hour")
        self.tables.quarantine.append(bad.select("shard_id", "seq_no", "line_no", "ts", "line", hour), batch_id)

    def _archive(self, classified: DataFrame, batch_id: int) -> None:
        rows = classified.select(
            "shard_id", "seq_no", "line_no", "ts", "content", "label", "year", "month", "date", "time",
            "model_version",
            utc_minute_text(F.col("ts"), classified.sparkSession).alias("minute"),
        )
        self.tables.messages.append(rows, batch_id)

    def _windows(self, spark: SparkSession, classified: DataFrame, batch_id: int) -> None:
        panes = W.pane_counts(classified, ["label"], "ts", self.slide)
        panes = panes.withColumn("hour", epoch_hour(F.col("pane_start"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if panes.isEmpty():
                return
            self.tables.panes.append(panes, batch_id)
            if "alerts" in self.outputs:
                refresh_alerts(spark, self.tables, self.layout.alerts, panes)
            if "windows" not in self.outputs:
                return
            touched = panes.select(
                F.explode(W.windows_of_pane(F.col("pane_start"), self.window, self.slide)).alias("window_start")
            ).distinct()
            ranked = refresh_windows(spark, self.tables, self.layout.windows, touched, self.window, self.slide)
            try:
                if self.console:
                    self._preview(ranked, batch_id)
            finally:
                ranked.unpersist()
        finally:
            panes.unpersist()

    def _preview(self, ranked: DataFrame, batch_id: int) -> None:
        top = W.preview_window_counts(ranked, self.preview_rows)
        print(f"-- batch {batch_id}: top {self.preview_rows} labels of each updated window")
        for row in top.toLocalIterator():  # holds a part of the windows at a time
            print(f"{row['window_end']}  {row['rank']:>2}. {row['label']}: {row['n']}")


def start_serving(
    records: DataFrame,
    model,
    layout: ServingLayout,
    trigger: dict | None = None,
    preview_rows: int = PREVIEW_ROWS,
    console: bool = True,
    query_name: str | None = None,
    outputs: tuple[str, ...] = OUTPUTS,
    tables: ServingTables | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the serving stream over streaming ``records`` (record schema).

    ``model`` is a fitted model or a refreshing source of versions (see
    :class:`moodflow.streaming.refresh.ModelSource`).  ``trigger`` defaults to
    a 10-second processing-time trigger.  ``outputs`` names the folders to write.
    ``tables`` are those of the layout, for a caller that goes on to compact
    them; see :class:`BatchProcessor` for ``compact_every``.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    processor = BatchProcessor(
        model, layout, preview_rows, console, outputs=outputs, tables=tables, compact_every=compact_every
    )
    writer = (
        records.writeStream.foreachBatch(processor)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(**trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
