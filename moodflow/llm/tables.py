"""Tables, shared storage and Arrow plumbing used by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodflow.session import checkpoint_root, ship_package

# Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 1 << 19
# Rows cross to a Python worker in batches of about this size, where the session does not set another.
# Spark counts 10,000 rows to a batch, which are tens of MB of text on both sides.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder in ``spark.checkpoint.dir``; nothing is created."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    The result no longer depends on earlier shuffles, so a lost executor
    costs only the tasks that were running on it.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return not df.take(1)


def held_out(doc_id) -> "F.Column":
    """Whether a document is reserved for evaluation: a fifth of all, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    start = size = 0
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def limit_batches(spark: SparkSession) -> None:
    """Have rows cross to Python workers in small batches, unless the session sets a size."""
    if _BATCH_BYTES[0] not in spark.conf.getAll:
        spark.conf.set(*_BATCH_BYTES)


def map_text(
    df: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: str | StructType,
    text: str = "text",
    keep: list[str] | None = None,
    limit: int = SLICE_BYTES,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Append columns that ``compute`` derives from column ``text``.

    ``compute`` gets the texts of some rows as an Arrow string array, then the
    columns ``also``, and returns one array per field, row for row.  Of the input columns, ``keep``
    (all by default) pass through; one that has the name of a new field is
    replaced by it.
    """
    new = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    passed = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in passed] + new.fields)
    ship_package(df.sparkSession)
    limit_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                columns = [part.column(c) for c in passed] + compute(*[part.column(c) for c in (text, *also)])
                yield pa.RecordBatch.from_arrays(columns, names=passed + new.names)

    return df.select(*dict.fromkeys([*passed, text, *also])).mapInArrow(run, schema)


# Largest number of ids that are sent to every executor to pick out rows.
MAX_BROADCAST_IDS = 2_000_000


def with_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose value is in the one column of ``ids``, or with ``left_anti`` the others.

    Up to ``MAX_BROADCAST_IDS`` ids go to the rows.  Beyond that both sides
    are shuffled and sorted, so that neither needs to fit in memory.
    """
    small = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids.hint("merge"), ids.columns[0], how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

