"""Removal of every passage that occurs more than once in the corpus.

A byte goes if it lies in a string of 200 bytes that also starts anywhere
else.  Suffix order puts such strings side by side.  Sorting all suffixes of a
corpus would move many times its size, so they are first divided.

* The least hash among the 90-byte pieces of a 200-byte string is its mark.
  Equal strings have equal marks.  Neighbouring starts mostly share a mark, so
  a text falls into stretches of about 55 starts, each with one mark.
* A mark found once cannot belong to a repeat.  A stretch that occurs whole
  somewhere else is repeated at all its starts.
* Only stretches that share their mark but not their whole content are left:
  those where a repeat begins or ends.  The suffixes of the stretches with the
  same mark are sorted together, and neighbours are compared.

Where very many different stretches share a mark, they are divided further,
by whole strings, and counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodflow.llm.suffixes import repeated_prefixes
from moodflow.llm.tables import free_name, map_text, table, with_ids, written
from moodflow.llm.words import SpanHasher, per_text, text_bytes
from moodflow.session import ship_package

LENGTH = 200
PIECE = 90
# Longest stretch, in starts.
MAX_STARTS = 128
# More different stretches with one mark than this are divided further.
MAX_STRETCHES = 2000
# Stretches whose suffixes are sorted in one call have about this many bytes.
SORTED_BYTES = 1 << 19

_WINDOW = LENGTH - PIECE + 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    """Stretches of starts with equal marks: text number, first start, number of starts, mark, content, ``loops``.

    ``loops`` is true if the mark's piece occurs twice within its reach, so
    that the stretch may hold equal strings itself.
    """
    names = ["text", "start", "starts", "mark", "content", "loops"]
    if len(data) < LENGTH:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
    hasher = SpanHasher(data)
    at = np.arange(len(data) - PIECE + 1)
    pieces = hasher(at, at + PIECE)
    marks = _sliding(pieces, _WINDOW, np.minimum)
    last = np.repeat(offsets[1:] - LENGTH, np.diff(offsets))[: len(marks)]
    valid = np.arange(len(marks)) <= last
    # A piece is chosen if it is the least of some valid string that holds it.
    reach = np.zeros(len(pieces) + _WINDOW - 1, np.uint64)
    reach[_WINDOW - 1 : _WINDOW - 1 + len(marks)] = np.where(valid, marks, 0)
    chosen = np.flatnonzero(_sliding(reach, _WINDOW, np.maximum) == pieces)
    chosen = chosen[np.argsort(pieces[chosen], kind="stable")]
    close = (pieces[chosen][1:] == pieces[chosen][:-1]) & (np.diff(chosen) < LENGTH)
    looping = np.unique(pieces[chosen][1:][close])
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (valid[1:] != valid[:-1])
    inner = offsets[(offsets > 0) & (offsets < len(marks))]
    new[inner] = True
    first = np.flatnonzero(new)
    since = np.arange(len(marks)) - np.repeat(first, np.diff(np.append(first, len(marks))))
    first = np.flatnonzero(since % MAX_STARTS == 0)
    size = np.diff(np.append(first, len(marks)))
    first, size = first[valid[first]], size[valid[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    content = hasher(first, first + size + LENGTH - 1)
    columns = (text, first - offsets[text], size, marks[first].view(np.int64), content.view(np.int64), np.isin(marks[first], looping))
    return pd.DataFrame(dict(zip(names, columns, strict=True)))


def _all_stretches(texts: DataFrame) -> DataFrame:
    """The stretches of every text: ``key`` (of the text), ``start``, ``starts``, ``mark``, ``content``, ``loops``."""

    def compute(column: pa.Array) -> list[pa.Array]:
        found = stretches(*text_bytes(column))
        ends = np.searchsorted(found["text"], np.arange(len(column) + 1))
        rows = pa.StructArray.from_arrays(
            [
                pa.array(found["start"], pa.int64()), pa.array(found["starts"], pa.int32()), pa.array(found["mark"]),
                pa.array(found["content"]), pa.array(found["loops"].astype(bool)),
            ],
            names=["start", "starts", "mark", "content", "loops"],
        )
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)]

    kind = "found array<struct<start: long, starts: int, mark: long, content: long, loops: boolean>>"
    return map_text(texts, compute, kind, keep=["key"]).select("key", F.inline("found"))


def _with_bytes(some: DataFrame, texts: DataFrame) -> DataFrame:
    """Stretches with their bytes, in a column ``bytes``."""
    texts = with_ids(texts, some.select("key").distinct()).dropDuplicates(["key"])
    span = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("starts") + LENGTH - 1)
    return some.join(texts, "key").select(*some.columns, span.alias("bytes"))


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    change = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _sort_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated starts among stretches, each mark's stretches being all here: ``key, start, starts``."""
    rows = rows.sort_values("mark", kind="stable", ignore_index=True)
    sizes = rows["bytes"].map(len).to_numpy()
    out = []
    marks = rows["mark"].to_numpy()
    begin = 0
    while begin < len(rows):
        end = int(np.searchsorted(np.cumsum(sizes[begin:]), SORTED_BYTES)) + begin + 1
        end = int(np.searchsorted(marks, marks[min(end, len(rows)) - 1], "right"))  # a mark is never parted
        some = rows.iloc[begin:end]
        data = np.frombuffer(b"".join(some["bytes"]), np.uint8)
        place = np.concatenate([[0], np.cumsum(sizes[begin:end])])
        starts = np.zeros(len(data) + 1, np.int64)
        np.add.at(starts, place[:-1], 1)
        np.add.at(starts, place[:-1] + some["starts"].to_numpy(), -1)
        found = repeated_prefixes(data, np.cumsum(starts[:-1]) > 0, LENGTH)
        a, b = _runs(found)
        own = np.searchsorted(place, a, "right") - 1
        keys, first = some["key"].to_numpy()[own], some["start"].to_numpy()[own]
        out.append(pd.DataFrame({"key": keys, "start": first + a - place[own], "starts": b - a}))
        begin = end
    return pd.concat(out)


def _count_strings(some: DataFrame) -> DataFrame:
    """Repeated starts among stretches with a very common mark, by counting whole strings."""

    def strings(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                at = np.arange(row.starts)
                value = SpanHasher(np.frombuffer(row.bytes, np.uint8))(at, at + LENGTH).view(np.int64)
                yield pd.DataFrame({"key": row.key, "start": row.start + at, "value": value})

    each = written(some.mapInPandas(strings, "key long, start long, value long"), "strings")
    often = each.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    return each.join(often, "value").select("key", "start", F.lit(1).cast("long").alias("starts"))


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where strings start that also start elsewhere: ``key, start, starts``, for texts ``key, text``.

    Texts with the same key are equal.
    """
    ship_package(texts.sparkSession)
    rows = written(_all_stretches(texts), "stretches")
    shared = rows.groupBy("mark").agg((F.count(F.lit(1)) > 1).alias("often"), F.max("loops").alias("loops"))
    rows = written(with_ids(rows, written(shared.where("often or loops").select("mark"), "marks")), "stretches")
    one = F.min(F.struct("key", "start", "starts")).alias("one")
    kinds = rows.groupBy("mark", "content").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops"), one)
    kinds = written(kinds.select("mark", "content", "n", "loops", "one.*"), "kinds")
    whole = rows.join(kinds.where("n > 1").select("mark", "content"), ["mark", "content"])
    groups = kinds.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), F.max("loops").alias("loops"))
    # If every stretch with a mark occurs twice, nothing is left to decide.
    groups = groups.where("least = 1 and (kinds > 1 or loops)").select("mark", "kinds")
    open_ = written(_with_bytes(kinds.select("mark", "key", "start", "starts").join(groups, "mark"), texts), "open")
    size = open_.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    buckets = 1 + size // (8 * SORTED_BYTES)
    usual = open_.where(F.col("kinds") <= MAX_STRETCHES).withColumn("bucket", F.pmod(F.xxhash64("mark"), F.lit(buckets)))
    usual = usual.groupBy("bucket").applyInPandas(
        lambda frame: _sort_group(frame[["mark", "key", "start", "starts", "bytes"]]), "key long, start long, starts long"
    )
    common = _count_strings(open_.where(F.col("kinds") > MAX_STRETCHES).select("key", "start", "starts", "bytes"))
    columns = ["key", "start", F.col("starts").cast("long").alias("starts")]
    return whole.select(*columns).unionByName(usual).unionByName(common)


def _covered(data: np.ndarray, offsets: np.ndarray, repeats: pa.Array) -> np.ndarray:
    """Which bytes of some texts are in repeated strings, given where those start in each text."""
    repeats = repeats.fill_null([]) if repeats.null_count else repeats
    text = np.repeat(np.arange(len(repeats)), repeats.value_lengths().to_numpy(zero_copy_only=False))
    start, starts = (np.asarray(column) for column in repeats.flatten().flatten())
    begin = offsets[:-1][text] + start
    change = np.bincount(begin, minlength=len(data) + 1)
    change -= np.bincount(np.minimum(begin + starts + LENGTH - 1, offsets[1:][text]), minlength=len(data) + 1)
    return np.cumsum(change[:-1]) > 0


def _left(data: np.ndarray, offsets: np.ndarray, covered: np.ndarray) -> list[bytes]:
    """The bytes of each text that are not covered, joined."""
    kept = data[~covered].tobytes()
    ends = (offsets - np.concatenate([[0], np.cumsum(covered)])[offsets]).tolist()
    return [kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _parted(docs: DataFrame, text: str, repeats: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with repeats, listed in a new column ``repeats``, and the rows without."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    texts = keyed.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    found = repeated_starts(texts).select(F.col("key").alias(key), F.struct("start", "starts").alias("at"))
    # A text has as many entries as it has repeated stretches.
    lists = written(found.distinct().groupBy(key).agg(F.collect_list("at").alias(repeats)), "repeats")
    keys = lists.select(key)
    return with_ids(keyed, keys).join(lists, key), with_ids(keyed, keys, "left_anti")


def removal_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What removing repeated passages does to every text.

    Returns a row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes that
    are left.  A null text is empty, and nothing is removed from texts
    under 200 bytes.  Of repeated rows every one loses the whole text, if that
    is long enough.
    """

    def report(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        covered = _covered(data, offsets, repeats)
        first = covered.copy()
        first[1:] &= ~covered[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = covered[inner]
        kept = [hashlib.sha256(left).hexdigest() for left in _left(data, offsets, covered)]
        counts = (np.diff(offsets), per_text(covered, offsets), per_text(first, offsets))
        return [*[pa.array(n, pa.int64()) for n in counts], pa.array(kept, pa.string())]

    hit, clean = _parted(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "repeats")
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    whole, none = F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.lit(0).cast("long")
    untouched = clean.select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2(whole, 256).alias("kept_sha256"),
    )
    cut = map_text(hit, report, fields, keep=["doc_id"], also=("repeats",))
    return cut.union(untouched).withColumnRenamed("doc_id", doc_id)


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the repeated passages in their texts; rows and other columns stay.

    A character that loses some of its bytes goes as a whole.  A text may be
    left empty; a null one stays null.
    """

    def cut(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        left = _left(data, offsets, _covered(data, offsets, repeats))
        return [pa.array([value.decode("utf-8", "ignore") for value in left], pa.string())]

    repeats = free_name(docs, "repeats")
    hit, clean = _parted(docs, text, repeats)
    keep = [c for c in docs.columns if c != text]
    hit = map_text(hit, cut, StructType([StructField(text, StringType())]), text, keep, also=(repeats,))
    return hit.select(*docs.columns).unionByName(clean.select(*docs.columns))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find and remove repeated passages in all documents."""
    return removal_report(table(spark, folder, "documents"))
