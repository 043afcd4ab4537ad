"""Sliding-window counts over message time.

Windows are ``[s, s + length)`` for every whole multiple ``s`` of the slide
since the epoch.  With a 60-second window sliding every 10 seconds each
message lies in six windows.

The counts are built from panes: messages are first counted
per slide-long pane (a partial aggregate the size of the number of panes, not
of messages) and each pane count is then added to the windows that contain
it.  This avoids replicating every message into six windows before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "60 seconds"
SLIDE = "10 seconds"
# How far before a window a label's usual share is measured, and from how many
# standard errors above it a share is worth an alert.
BASE = "600 seconds"
ALERT_Z = 3.0


def duration_seconds(duration: str) -> int:
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * scale


def pane_start(ts: Column, slide: str = SLIDE) -> Column:
    """Start of the slide-long pane holding ``ts``."""
    return F.window(ts, slide).start


def windows_of_pane(pane: Column, window: str = WINDOW, slide: str = SLIDE) -> Column:
    """Array of the starts of every window that contains the pane starting at ``pane``."""
    w, s = duration_seconds(window), duration_seconds(slide)
    if w % s:
        raise ValueError("window length must be a multiple of the slide")
    return F.sequence(pane - F.expr(f"INTERVAL {w - s} SECONDS"), pane, F.expr(f"INTERVAL {s} SECONDS"))


def pane_counts(df: DataFrame, by: list[str], ts_col: str = "ts", slide: str = SLIDE, value: Column | None = None) -> DataFrame:
    """``pane_start, *by, n``: messages (or the sum of ``value``) per pane."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(pane_start(F.col(ts_col), slide).alias("pane_start"), *by).agg(agg.alias("n"))


def windows_from_panes(panes: DataFrame, by: list[str], window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Add pane counts into windows: ``window_start, window_end, *by, n``."""
    w = duration_seconds(window)
    return (
        panes.select(F.explode(windows_of_pane(F.col("pane_start"), window, slide)).alias("window_start"), *by, "n")
        .groupBy("window_start", *by)
        .agg(F.sum("n").alias("n"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {w} SECONDS")).alias("window_end"),
            *by,
            F.col("n").cast("long").alias("n"),
        )
    )


def sliding_counts(
    df: DataFrame,
    by: list[str],
    ts_col: str = "ts",
    window: str = WINDOW,
    slide: str = SLIDE,
) -> DataFrame:
    """Messages per window and ``by`` values: ``window_start, window_end, *by, n``."""
    return windows_from_panes(pane_counts(df, by, ts_col, slide), by, window, slide)


def sliding_label_counts(
    df: DataFrame,
    ts_col: str = "ts",
    label_col: str = "label",
    window: str = WINDOW,
    slide: str = SLIDE,
) -> DataFrame:
    """Messages per predicted label in sliding windows."""
    out = sliding_counts(df.withColumnRenamed(label_col, "label"), ["label"], ts_col, window, slide)
    return out


def rank_window_counts(counts: DataFrame, window_col: str = "window_start") -> DataFrame:
    """Add ``rank``: 1.. per window by ``n`` descending, then label ascending."""
    order = Window.partitionBy(window_col).orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("rank", F.row_number().over(order))


def preview_window_counts(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The leading ``n`` ranked rows of each window, in window and rank order."""
    return ranked.where(F.col("rank") <= n).orderBy("window_start", "rank")


def window_label_share(counts: DataFrame) -> DataFrame:
    """Add each label's share of its window: ``total`` and ``share = n / total``."""
    total = F.sum("n").over(Window.partitionBy("window_start"))
    return counts.withColumn("total", total).withColumn("share", F.col("n") / F.col("total"))


def top_per_group(counts: DataFrame, group: list[str], item: str, k: int, value: str = "n") -> DataFrame:
    """The ``k`` rows per group with the largest ``value``, ties by ``item``; adds ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def format_count_line(n: Column, label: Column) -> Column:
    """The text line ``(n,label)`` written for one window row."""
    return F.format_string("(%d,%s)", n, label)


def share_shifts(panes: DataFrame, window: str = WINDOW, slide: str = SLIDE, base: str = BASE, alert_z: float = ALERT_Z) -> DataFrame:
    """How each label's share of a window differs from its share of the time before.

    ``panes`` are counts ``pane_start, label, n``, in any number of rows per
    pane.  Returns ``window_start, label, n, total, share, base_share, z,
    alert`` for every window and label with a message.  ``base_share`` is null
    without earlier messages.  ``z`` is the difference in standard errors of
    the window's share, null where the base share leaves no room for any.
    """
    step = duration_seconds(slide)
    next_window = F.col("pane_start") + F.expr(f"INTERVAL {step} SECONDS")
    last_window = F.col("pane_start") + F.expr(f"INTERVAL {duration_seconds(base)} SECONDS")
    later = F.sequence(next_window, last_window, F.expr(f"INTERVAL {step} SECONDS"))
    panes = panes.groupBy("pane_start", "label").agg(F.sum("n").alias("n"))
    none = F.lit(0).cast("long")
    now = panes.select(F.explode(windows_of_pane(F.col("pane_start"), window, slide)).alias("window_start"), "label", "n", none.alias("b"))
    before = panes.select(F.explode(later).alias("window_start"), "label", none.alias("n"), F.col("n").alias("b"))
    counts = now.union(before).groupBy("window_start", "label").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    whole = Window.partitionBy("window_start")  # a row for each label
    counts = counts.withColumns({"total": F.sum("n").over(whole), "base_total": F.sum("b").over(whole)}).where("n > 0")
    share, usual = F.col("n") / F.col("total"), F.try_divide(F.col("b"), F.col("base_total"))
    rows = counts.select("window_start", "label", "n", "total", share.alias("share"), usual.alias("base_share"))
    error = F.sqrt(F.col("base_share") * (1 - F.col("base_share")) / F.col("total"))
    return rows.withColumn("z", F.try_divide(F.col("share") - F.col("base_share"), error)).withColumn(
        "alert", F.coalesce(F.col("z") >= alert_z, F.lit(False))
    )
