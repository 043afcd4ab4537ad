"""A table that a stream appends to and that can be rewritten while it is read.

Every batch adds small files, part by part (a part is, say, a minute of
arrival).  A rewrite merges the files of the parts that changed, and may
change their rows on the way.  Layout::

    appended/<part>=…/batch_id=…/    rows as the batches wrote them
    merged/<part>=…/generation=…/    parts as a rewrite left them
    live/v=…/                        which generation of each merged part is live,
                                     and up to which batch appended rows are in them

Readers take the newest complete version of the live list: the parts it names,
and the appended rows of later batches.  A rewrite writes its parts beside the
old ones and publishes a new list in one step, so a reader sees each row once
before, during and after it, and a rewrite that stops half-way changes nothing.

Replaced files are left in place for readers that have begun.
:meth:`LiveTable.remove_replaced` removes those that this object wrote itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import no_rows
from moodflow.streaming.versions import (
    file_system, folder_names, mark_complete, newest_version, path_exists, version_path,
)

# Rows of a part that go to one merged file.
FILE_ROWS = 1_000_000
# Up to this number, wanted parts are looked for one by one; beyond it their folder is listed once.
LISTED_FROM = 20


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df``.

    With ``rebalance`` the rows are first rebalanced on the partition columns,
    so adaptive execution writes few, evenly sized files per partition and
    splits a partition that is too large instead of giving it one task.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


class LiveTable:
    """A table at ``path`` with the data columns ``schema``, kept in parts by column ``part``.

    ``part`` is a column of type ``part_type`` besides those of the schema,
    and never null.
    One process at a time may append, and one may rewrite.
    """

    def __init__(self, path: str, schema: str, part: str, part_type: str = "bigint"):
        self.path, self.schema, self.part = path, schema, part
        self.part_type = part_type
        self._appended, self._merged, self._live = (os.path.join(path, f) for f in ("appended", "merged", "live"))
        # Batches and generations that this object wrote, and folders of them that were replaced.
        self._own: set[tuple[str, int]] = set()
        self._replaced: list[str] = []

    # Reading ------------------------------------------------------------------
    def _stored(self, spark: SparkSession, folder: str, columns: str, parts: list[int] | None) -> DataFrame:
        """Rows under ``folder``, with ``file``; of the given parts only, if any are given."""
        schema = f"{self.schema}, {columns}, {self.part} {self.part_type}"
        if parts is None:
            paths = [folder] if path_exists(spark, folder) else []
        else:
            names = [f"{self.part}={p}" for p in sorted(parts)]
            if len(names) > LISTED_FROM:
                there = set(folder_names(spark, folder))
                names = [n for n in names if n in there]
            else:
                names = [n for n in names if path_exists(spark, os.path.join(folder, n))]
            paths = [os.path.join(folder, n) for n in names]
        if not paths:
            return no_rows(spark, f"{schema}, file string")
        rows = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        return rows.select("*", F.col("_metadata.file_path").alias("file"))

    def _list(self, spark: SparkSession, version: int | None) -> tuple[DataFrame, int]:
        """The live list (``part, generation``) of a version, and the last batch in its parts."""
        schema = f"{self.part} {self.part_type}, generation bigint, upto bigint"
        if version is None:
            return no_rows(spark, schema).drop("upto"), -1
        listed = spark.read.schema(schema).parquet(os.path.join(version_path(self._live, version), "parts"))
        return listed.drop("upto"), listed.agg(F.max("upto")).first()[0]

    def _rows(self, spark: SparkSession, version: int | None, parts: list[int] | None = None) -> DataFrame:
        listed, upto = self._list(spark, version)
        appended = self._stored(spark, self._appended, "batch_id bigint", parts).where(F.col("batch_id") > upto)
        if version is None:
            return appended
        merged = self._stored(spark, self._merged, "batch_id bigint, generation bigint", parts)
        merged = merged.join(listed, [self.part, "generation"], "left_semi").drop("generation")
        return appended.unionByName(merged)

    def read(self, spark: SparkSession, parts: list[int] | None = None) -> DataFrame:
        """The live rows: the data columns, the part, ``batch_id``, and the ``file`` that holds each row.

        Given whole-numbered ``parts``, only their folders are looked at.
        """
        return self._rows(spark, newest_version(spark, self._live)[0], parts)

    # Writing ------------------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch.  A replayed batch replaces what it wrote."""
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(rows, self._appended, [self.part, "batch_id"])
        self._own.add(("batch_id", batch_id))

    def rewrite(
        self,
        spark: SparkSession,
        upto: int,
        change: Callable[[DataFrame], DataFrame] | None = None,
        where: Column | Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Merge what was appended up to batch ``upto``, which must be finished, and return the number of parts rewritten.

        Each part that has such rows gets one file, or more if it has over
        ``FILE_ROWS`` rows.  With ``where``, a condition or a function that
        picks rows, parts that hold such a row are rewritten too.  ``change``
        takes the rows of all these parts and returns those to store.
        """
        version, new = newest_version(spark, self._live)
        listed, merged_upto = self._list(spark, version)
        upto = max(upto, merged_upto)
        appended = self._stored(spark, self._appended, "batch_id bigint", None).where(f"batch_id > {merged_upto} and batch_id <= {upto}")
        # A value for each folder, not for each row.
        folders = [("batch_id", *r) for r in appended.select("batch_id", self.part).distinct().collect()]
        live = self._rows(spark, version).where(F.col("batch_id") <= upto)
        touched = {part for _, _, part in folders}
        if where is not None:
            wanted = where(live) if callable(where) and not isinstance(where, Column) else live.where(where)
            touched |= {r[0] for r in wanted.select(self.part).distinct().collect()}
        if not touched:
            return 0
        # Each attempt takes a number of its own, so what a failed one left is never read.
        fs, begun = file_system(spark, version_path(self._live, new))
        fs.mkdirs(begun)
        is_touched = F.col(self.part).isin(list(touched))
        folders += [("generation", r["generation"], r[self.part]) for r in listed.where(is_touched).collect()]

        rows = live.where(is_touched).drop("file")
        files = rows.groupBy(self.part).agg((1 + F.floor(F.count(F.lit(1)) / FILE_ROWS)).alias("_files"))
        rows = (change(rows) if change else rows).join(files, self.part)
        spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "_files"]), F.col("_files"))
        generation = F.lit(new).cast("long")
        write_partitions(
            rows.withColumn("_file", spread).repartition(self.part, "_file").drop("_file", "_files").withColumn("generation", generation),
            self._merged, [self.part, "generation"], rebalance=False,
        )
        # As an Arrow table, which takes no Python workers.
        parts = spark.createDataFrame(pa.table({self.part: list(touched)})).withColumn("generation", generation)
        parts = parts.unionByName(listed.where(~is_touched)).withColumn("upto", F.lit(upto).cast("long"))
        parts.coalesce(1).write.parquet(os.path.join(version_path(self._live, new), "parts"))
        mark_complete(spark, self._live, new)

        self._own.add(("generation", new))
        for kind, number, part in folders:
            if (kind, number) in self._own:
                root = self._appended if kind == "batch_id" else self._merged
                self._replaced.append(os.path.join(root, f"{self.part}={_folder_value(spark, part)}", f"{kind}={number}"))
        return len(touched)

    def remove_replaced(self, spark: SparkSession) -> int:
        """Remove the replaced folders that this object wrote; call it when readers from before the rewrite are done.

        Returns their number.  Folders that other processes wrote stay.
        """
        for folder in self._replaced:
            fs, path = file_system(spark, folder)
            fs.delete(path, True)
        removed, self._replaced = len(self._replaced), []
        return removed


def _folder_value(spark: SparkSession, value) -> str:
    """A part's value as it is written in folder names."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(str(value))
