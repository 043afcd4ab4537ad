"""Near-duplicate documents by MinHash with tensored bands.

A document is the set of its five-word shingles.  Locality-sensitive hashing
wants many tables, each keyed by several MinHash values.  Here the values
come in two small collections of bands.  Every pair of a band from the first
and one from the second is the key of one table, so 2 x 14 bands serve 196
tables.  Two documents meet in some table exactly if they share a band of
each collection.

Documents with equal sets are joined at once and go on as one.  Next, each
document is compared with the smallest one it meets, which settles most table
cells.  In the cells that still hold several groups, documents of different
groups are compared by their MinHash values, block by block.  A sketch
of each set, as large as the set asks for, rules out most pairs that only share
a passage or a template, and never a similar one.  A link counts only if the full sets confirm it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.tables import is_empty, map_text, table, with_ids, written
from moodflow.llm.words import find_words, mix, text_bytes

SHINGLE_WORDS = 5
# Documents are linked from this many hundredths of intersection over union on.
MIN_PERCENT = 75
# Bands in each of the two collections, and MinHash values in a band.  At the
# threshold, two documents share a band of both with probability 1 - 2e-5.
BANDS = 14
BAND_VALUES = 2

# Pairs with fewer of the 56 values in common are not similar; at the threshold
# a pair falls below with probability 1e-7.
LEAST_EQUAL = 24
# Bits of a set's sketch: each tells whether an odd number of shingles fall on it.
# There are two to four for each shingle, within these bounds.
SKETCH_BITS = (1024, 32768)
# Bytes of sketches that are compared at once.
COMPARED_BYTES = 8 << 20
# Documents of a cell that are compared in one group.
BLOCK = 512
# Rows of cells that are handled in one task, roughly.
TASK_ROWS = 20_000

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each text's start.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, lower=True)
    n = np.diff(words.offsets)
    value = np.zeros(max(len(words.hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        value = mix(value + words.hashes[k : k + len(value)] + np.uint64(k + 1))
    text = words.text_of
    whole = text[: len(value)] == text[SHINGLE_WORDS - 1 :] if len(value) else np.zeros(0, bool)
    value, owner = value[whole], text[: len(value)][whole]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    single = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        more = n[short] > k
        single[more] = mix(single[more] + words.hashes[words.offsets[:-1][short[more]] + k] + np.uint64(k + 101))
    value, owner = np.concatenate([value, single]), np.concatenate([owner, short])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _signatures(texts: pa.Array) -> list[pa.Array]:
    """Set size, two 64-bit checksums of the set, the bands of both collections and the sketch."""
    value, offsets = shingles(texts)
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[:-1][filled]
    sums = np.zeros((2, len(texts)), np.uint64)
    bands = np.zeros((len(texts), 2 * BANDS), np.uint64)
    if len(filled):
        for k in range(2):
            sums[k, filled] = np.add.reduceat(mix(value + np.uint64(k + 1)), starts)
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat(((value ^ (value >> np.uint64(29))) * seed) >> np.uint64(32), starts)
            band = k // BAND_VALUES
            bands[filled, band] = (bands[filled, band] << np.uint64(32)) | least
    sizes = np.diff(offsets)
    bits = np.clip(2 ** np.ceil(np.log2(2 * np.maximum(sizes, 1))).astype(np.int64), *SKETCH_BITS)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, sizes) + (value & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(at, minlength=int(bits.sum())).astype(np.uint8) & 1).tobytes()
    each = np.arange(len(texts) + 1) * BANDS
    first, second = np.ascontiguousarray(bands[:, :BANDS]).ravel(), np.ascontiguousarray(bands[:, BANDS:]).ravel()
    return [
        pa.array(np.diff(offsets)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
        _lists(first, each), _lists(second, each),
        pa.array([odd[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), bits.tolist())], pa.binary()),
    ]


def _shared_bands(sets: DataFrame, collection: str) -> DataFrame:
    """The bands that a document shares with another one, with their numbers: ``node`` and the collection."""
    rows = sets.select("node", F.posexplode(collection).alias("i", "band"))
    shared = rows.groupBy("i", "band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("i", "band")
    # At most as many bands for a document as the collection has.
    return rows.join(shared, ["i", "band"]).groupBy("node").agg(F.collect_list(F.struct("i", "band")).alias(collection))


def _cells(sets: DataFrame) -> DataFrame:
    """Cells of the tables: ``cell, table, node``.  A document has up to 196 rows."""
    both = _shared_bands(sets, "first").join(_shared_bands(sets, "second"), "node")
    rows = both.select("node", "second", F.explode("first").alias("a")).select(
        "node", "a", F.explode("second").alias("b")
    )
    table_ = (F.col("a.i") * BANDS + F.col("b.i")).alias("table")
    return rows.select(F.xxhash64("a", "b").alias("cell"), table_, "node")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``u, v`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("s"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    union = F.size("s") + F.size("t") - both
    return pairs.join(left, "u").join(right, "v").where(100 * both >= MIN_PERCENT * union).select("u", "v")


def _mixed(cells: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Cells with the component of each document, without the cells that hold only one component."""
    rows = cells.withColumn("component", F.col("node"))
    if groups is not None:
        rows = cells.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("cell").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    )
    return rows.join(mixed.where("a < b").select("cell", "blocks"), "cell")


def _folded(sketches: pd.Series, n_bytes: int) -> np.ndarray:
    """Sketches, of at least ``n_bytes``, brought to that size.

    A shingle falls on its hash modulo the size, a power of two, so halves are joined by exclusive or.
    """
    out = np.zeros((len(sketches), n_bytes // 8), np.uint64)
    for row, sketch in enumerate(sketches):
        out[row] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, n_bytes // 8))
    return out


def _can_be_similar(a: pd.DataFrame, b: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the sets of rows i of a and rows j of b can be similar, by their sketches.

    Two sketches differ in at most as many bits as there are shingles in only
    one of the sets.  Those of different sizes are compared at the smaller one.
    """
    possible = np.zeros(len(i), bool)
    if not len(i):
        return possible
    n_bytes = np.minimum(a["sketch"].str.len().to_numpy()[i], b["sketch"].str.len().to_numpy()[j])
    sizes = a["n_shingles"].to_numpy()[i] + b["n_shingles"].to_numpy()[j]
    for size in np.unique(n_bytes):
        pairs = np.flatnonzero(n_bytes == size)
        # Only sketches of rows that are in a pair are brought to the size.
        (some_i, at_i), (some_j, at_j) = (np.unique(x[pairs], return_inverse=True) for x in (i, j))
        p, q = _folded(a["sketch"].iloc[some_i], size), _folded(b["sketch"].iloc[some_j], size)
        for some in np.array_split(np.arange(len(pairs)), 1 + len(pairs) * int(size) // COMPARED_BYTES):
            differ = np.bitwise_count(p[at_i[some]] ^ q[at_j[some]]).sum(1, dtype=np.int64)
            some = pairs[some]
            possible[some] = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * sizes[some]
    return possible


def _alike(a: pd.DataFrame, b: pd.DataFrame, table_: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a and b in different components with enough equal values, if they first meet in this table."""
    x, y = (np.frombuffer(b"".join(rows["values"]), np.int64).reshape(len(rows), 2 * BANDS) for rows in (a, b))
    equal = (x.view(np.int32)[:, None] == y.view(np.int32)[None]).sum(2, dtype=np.int16)
    apart = a["component"].to_numpy()[:, None] != b["component"].to_numpy()
    i, j = np.nonzero((equal >= LEAST_EQUAL) & apart)
    possible = _can_be_similar(a, b, i, j)
    i, j = i[possible], j[possible]
    same = x[i] == y[j]
    first = same[:, :BANDS].argmax(1) * BANDS + same[:, BANDS:].argmax(1) == table_
    return a["node"].to_numpy()[i[first]], b["node"].to_numpy()[j[first]]


def _compare_cells(rows: pd.DataFrame) -> pd.DataFrame:
    """Promising pairs ``u, v`` of many cells; a large cell comes as pairs of blocks."""
    rows = rows.sort_values(["cell", "low", "high"], ignore_index=True)
    keys = rows[["cell", "low", "high"]].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    us, vs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        some = rows.iloc[begin:end]
        low, high = keys[begin, 1:]
        a = some[some["block"] == low] if low != high else some
        b = some[some["block"] == high] if low != high else some
        for start in range(0, len(a), 128):
            u, v = _alike(a.iloc[start : start + 128], b, some["table"].iloc[0])
            us.append(np.minimum(u, v))
            vs.append(np.maximum(u, v))
    return pd.DataFrame({"u": np.concatenate(us), "v": np.concatenate(vs)}).drop_duplicates()


def _promising_pairs(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of different components that meet in a cell and have similar MinHash values."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    rows = cells.select("cell", "table", "node", "component", "blocks", block)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Each row is there once for every block of its cell.
    buckets = 1 + cells.agg(F.sum("blocks")).first()[0] // TASK_ROWS
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(buckets)))

    @F.pandas_udf("binary")
    def packed(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate(x).astype(np.int64).tobytes() for x in zip(first, second, strict=True)])

    values = sets.select("node", packed("first", "second").alias("values"), "sketch", "n_shingles")
    columns = ["bucket", "cell", "low", "high", "block", "table", "node", "component", "values", "sketch", "n_shingles"]
    rows = rows.join(values, "node").select(*columns)
    return rows.groupBy("bucket").applyInPandas(_compare_cells, "u long, v long").distinct()


def _link_cells(cells: DataFrame, bands: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Components of the similar documents that meet in a cell: ``node, component``; None without any."""
    first = cells.groupBy("cell").agg(F.min("node").alias("u"))
    pairs = cells.join(first, "cell").groupBy(F.col("node").alias("v")).agg(F.min("u").alias("u")).where("u < v")
    links = written(_confirmed(pairs, sets), "confirmed")
    groups = None if is_empty(links) else written(components(links), "groups")
    rest = written(_mixed(cells, groups), "cells")
    if is_empty(rest):
        return groups
    links = _confirmed(_promising_pairs(rest, bands), sets)
    if groups is not None:
        links = links.unionByName(groups.select(F.col("node").alias("u"), F.col("component").alias("v")))
    return components(links)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are equal or similar in their shingles, directly or by way of others.

    Returns a row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept``, true for that document.
    Texts without words are alone and kept.  So are rows without an id, whose
    ``component_id`` is null.  The texts of rows that repeat an id stand for
    one document: what is linked with one of them is linked with the id.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fields = "n_shingles long, sum_a long, sum_b long, first array<long>, second array<long>, sketch binary"
    rows = written(map_text(docs, _signatures, fields, keep=["doc_id"]), "signatures")
    content = ["n_shingles", "sum_a", "sum_b"]
    linked = rows.where("doc_id is not null and n_shingles > 0")
    bands = F.min_by(F.struct("first", "second", "sketch"), "doc_id").alias("bands")
    sets = written(linked.groupBy(*content).agg(F.min("doc_id").alias("node"), bands), "sets")
    bands = sets.select("node", "n_shingles", "bands.*")
    cells = written(_cells(bands), "cells")
    wanted = cells.select(F.col("node").alias("doc_id")).distinct()

    def hashes(texts: pa.Array) -> list[pa.Array]:
        return [_lists(*shingles(texts))]

    full = map_text(with_ids(docs, wanted), hashes, "shingles array<long>", keep=["doc_id"])
    groups = _link_cells(cells, bands, written(full.withColumnRenamed("doc_id", "node"), "shingles"))
    nodes = sets.select(*content, "node")
    if groups is not None:
        nodes = nodes.join(groups, "node", "left").select(*content, F.coalesce("component", "node").alias("node"))
    own = (F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).alias("own")
    out = rows.select("doc_id", *content).join(nodes, content, "left")
    component = F.when(own, F.col("node")).otherwise(F.col("doc_id"))
    return out.select(
        F.col("doc_id").alias(doc_id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, and all its columns."""
    verdicts = near_duplicates(docs, doc_id, text)
    return with_ids(docs, written(verdicts.where("not kept").select(doc_id).distinct(), "dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates among all documents."""
    return near_duplicates(table(spark, folder, "documents"))
