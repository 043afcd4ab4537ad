"""Opinions counted by author instead of by message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_copies(lines: DataFrame) -> DataFrame:
    """One row for each different ``line``: the one received first, then that of the lowest ``line_id``."""
    first = F.min(F.struct("received_at", "line_id", "line")).alias("first")
    return lines.groupBy(F.sha2("line", 256).alias("same")).agg(first).select("first.*")


def authors_by_opinion(statuses: DataFrame, labels: DataFrame) -> DataFrame:
    """How many authors hold each label at the end of each minute: ``minute, label, authors, share``.

    ``statuses`` have ``author, received_at, line_id, label``; rows without
    an author are left out.  An author holds the label of their latest status
    until their next one.  There is a row for each of ``labels`` (``label``)
    and each minute (UTC) with a status.
    """
    minute = F.floor(F.unix_seconds("received_at") / 60).alias("minute")
    # However much an author writes, a minute leaves one row of theirs.
    latest = F.max_by("label", F.struct("received_at", "line_id")).alias("label")
    held = statuses.where("author is not null").groupBy("author", minute).agg(latest)
    before = F.lag("label").over(Window.partitionBy("author").orderBy("minute"))
    changes = held.withColumn("before", before).where("before is null or before != label")
    gained = changes.select("minute", "label", F.lit(1).alias("d"))
    lost = changes.where("before is not null").select("minute", F.col("before").alias("label"), F.lit(-1).alias("d"))
    # From here on a row for each minute and label.
    each_label = F.explode(labels.select(F.collect_set("label")).scalar()).alias("label")
    grid = held.select("minute").distinct().select("minute", each_label)
    moves = gained.union(lost).groupBy("minute", "label").agg(F.sum("d").alias("d"))
    so_far = Window.partitionBy("label").orderBy("minute")
    counts = grid.join(moves, ["minute", "label"], "left").withColumn("authors", F.sum(F.coalesce("d", F.lit(0))).over(so_far))
    everyone = F.sum("authors").over(Window.partitionBy("minute"))
    return counts.select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "label", "authors", (F.col("authors") / everyone).alias("share")
    )
