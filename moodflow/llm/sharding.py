"""Even shards by histogram sort.

Every row gets a sort key of 63 bits.  The candidate boundaries between
shards are the keys that end in zeros after their first few bits.  One pass
over all partitions counts the bytes below each candidate.  Where the nearest
candidate is not close enough to an even cut, the next pass refines the
candidates around it by some more bits.  The driver sees only these counts,
whose number depends on the shards, not on the rows.  When all boundaries
meet the tolerance, the rows are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.tables import table, written

SHARDS = 24
# Bytes that a document takes in a shard besides its text.
OVERHEAD = 8
# How far a boundary may lie from an even cut, as a share of a shard.
TOLERANCE = 0.001

KEY_BITS = 63
# Bits by which a pass refines the candidates.
STEP_BITS = 9
# Runs that the rows of a shard are numbered in.
RUNS = 256


@dataclass
class Cut:
    """A boundary under search: its target lies in the keys that start with ``prefix``."""

    target: float
    prefix: int = 0
    below: int = 0  # bytes with a smaller prefix
    key: int | None = None


def find_boundaries(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut ``rows`` (``key``, ``size``) into ``parts`` runs of near-equal total size.

    Rows of equal key are never parted, so a run may be off by the size of
    one key's rows.
    """
    total = int(rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    cuts = [Cut(total * i / parts) for i in range(1, parts)]
    bits = 0
    while bits < KEY_BITS and (open_ := [c for c in cuts if c.key is None]):
        rest = KEY_BITS - bits - STEP_BITS
        prefix = F.shiftright("key", KEY_BITS - bits) if bits else F.lit(0).cast("long")
        wanted = rows.where(prefix.isin(sorted({c.prefix for c in open_})))
        counted = wanted.groupBy(F.shiftright("key", rest).alias("prefix")).agg(F.sum("size").alias("bytes"))
        sizes = sorted((r["prefix"], int(r["bytes"])) for r in counted.collect())
        for cut in open_:
            below = cut.below
            for longer, size in sizes:
                if longer >> STEP_BITS != cut.prefix:
                    continue
                if below + size >= cut.target or rest == 0:
                    before, after = cut.target - below, below + size - cut.target
                    if min(before, after) <= tolerance * total / parts or rest == 0:
                        cut.key = (longer + (after < before)) << rest
                    cut.prefix, cut.below = longer, below
                    break
                below += size
            else:
                cut.key = (cut.prefix + 1) << (KEY_BITS - bits)
        bits += STEP_BITS
    return [min(c.key or 0, 2**KEY_BITS - 1) for c in cuts]


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    tolerance: float = TOLERANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Give every row a shard and a gapless position in it, with near-equal bytes in all shards.

    A row's size is its text in UTF-8 and a fixed overhead; a null text has
    no bytes.  Keys start with a checksum of the text, so copies of a text
    stand together unless they cross a boundary, and go on with a hash of the
    id, so that they can.  Rows equal in both are kept apart by position
    only.  ``grown_shard`` is null: the sizes decide about a row's shard, and
    one more shard would move most rows.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    checksum = F.crc32(content)
    id_hash = F.xxhash64(F.col(doc_id)).bitwiseAND(F.lit(2**31 - 1))
    rows = written(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + OVERHEAD).cast("long").alias("size"),
            checksum.alias("text_crc32"),
            F.shiftleft(checksum, 31).bitwiseOR(id_hash).alias("key"),
        ),
        "shard-keys",
    )
    shard = F.lit(0)
    for boundary in find_boundaries(rows, shards, tolerance):
        shard = shard + (F.col("key") >= boundary).cast("int")
    placed = rows.withColumn("shard", shard).withColumn("run", F.pmod("key", F.lit(RUNS)).cast("int"))
    # One row for each run of each shard.
    sizes = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    runs = sizes.select("shard", "run", before.alias("before"))
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "doc_id", "size")) - 1
    return (
        placed.withColumn("in_run", in_run)
        .join(F.broadcast(runs), ["shard", "run"])
        .select(
            F.col("doc_id").alias(doc_id), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("before") + F.col("in_run")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to one of the shards."""
    return assign_shards(table(spark, folder, "documents"))
