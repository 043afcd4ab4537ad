"""Packing documents into training sequences of a fixed length.

Documents are tokenised and end with an end-of-text id; only those longer
than a sequence are cut.  Which lengths share a sequence is decided on the
number of pieces of each length.  That table has at most one row for each
possible length, however large the corpus, so the driver can hold it.

First come dominance reductions: a piece is fixed together with one or two
others when, by exchanging pieces, every other way to fill its sequence can
be turned into this one without needing more sequences.  What remains is
packed by best fit, longest first.  The pieces then take their places by
their number among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.memo import Memo
from moodflow.llm.tables import limit_batches, slices, table, written
from moodflow.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
# Stretches and words that each worker process remembers.
MEMO_STRETCHES = 300_000
MEMO_WORDS = 150_000
END_OF_TEXT = 1

_BLANK = re.compile(r"\s")

_PIECES = "doc_id {}, piece int, start long, length long, ids_crc32 long, part int, place long"


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves and the others follow from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}


class WordTokenizer:
    """Ids of texts from a tokenizer whose words never reach across a space or line feed.

    Every stretch between those is normalised, many at a time, cut into words
    and encoded by the tokenizer's own model.  Stretches and words that have
    been seen before are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text in a document
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self._letters = _byte_letters()
        self._stretches, self._words = Memo(MEMO_STRETCHES), {}

    def _word(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()
        found = self._model.tokenize(word if plain else word.encode().decode("latin-1").translate(self._letters))
        self._words[word] = ids = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        return ids

    def _learn(self, stretches: list[str]) -> None:
        memo, words, find = self._stretches, self._words, self._pattern.findall
        simple = [s for s in stretches if s and not _BLANK.search(s)]
        for at in range(0, len(simple), 500):
            some = simple[at : at + 500]
            normal = self._tokenizer.normalizer.normalize_str(" ".join(some)).split(" ")
            for stretch, text in zip(some, normal, strict=True):
                if text.isalpha():
                    memo[stretch] = words.get(text) or self._word(text)
                else:
                    memo[stretch] = b"".join([words.get(w) or self._word(w) for w in find(text)])
        for stretch in set(stretches).difference(simple) if len(simple) < len(stretches) else ():
            ids = self._tokenizer.encode(stretch, add_special_tokens=False).ids
            memo[stretch] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts (one more entry at the end).

        Each different stretch of the texts is looked up once; the ids are
        then gathered by the stretches' numbers.
        """
        cut = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
        numbered = cut.flatten().dictionary_encode()
        stretches = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(self._stretches.missing(stretches))
        known = [self._stretches[s] for s in stretches]
        ids = np.frombuffer(b"".join(known), np.uint32)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        self._stretches.rotate()
        if len(self._words) > MEMO_WORDS:
            self._words.clear()

        which = numbered.indices.to_numpy()
        n = sizes[which]
        ends = np.cumsum(n)
        first = np.cumsum(sizes) - sizes
        gathered = ids[np.repeat(first[which] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        counts = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        return gathered, np.concatenate([[0], ends])[counts]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(path)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens.

    ``part`` and ``place`` number the pieces of equal length within a task.
    """
    ship_package(docs.sparkSession)
    limit_batches(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for some in slices(batch, text):
                source, rows = [], []
                ids, starts = tokenizer.encode(some.column(text))
                # A place for the end of each text.
                ids, starts = np.insert(ids, starts[1:], END_OF_TEXT), starts + np.arange(len(starts))
                for row in range(some.num_rows):
                    start, end = int(starts[row]), int(starts[row + 1])
                    for piece, at in enumerate(range(start, end, length)):
                        own = ids[at : min(at + length, end)]
                        n = len(own)
                        source.append(row)
                        rows.append((piece, at - start, n, zlib.crc32(own), part, seen[n]))
                        seen[n] += 1
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(doc_id).take(pa.array(source)), *columns], names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, _PIECES.format(kind))


Fill = tuple[tuple[int, ...], int]  # the lengths in a sequence, and how many sequences are filled so


def _smallest(counts: Counter, lengths: list[int], n: int, least: int = 0) -> int | None:
    """Total of the n shortest pieces longer than ``least``; None if there are fewer."""
    total = 0
    for size in lengths:
        if size > least and counts[size]:
            take = min(n, counts[size])
            total, n = total + take * size, n - take
            if not n:
                return total
    return None


def reduce_by_dominance(counts: Counter, capacity: int) -> list[Fill]:
    """Fix every sequence that provably dominates the alternatives; ``counts`` keeps the rest.

    For the longest piece j, let k be the longest other piece that fits beside it.

    * Nothing fits: j is alone.
    * j and k fill the sequence, or no two others fit beside j: whatever else
      stood beside j would fit in k's place, so j and k belong together.
    * At most two others fit, and with l the longest piece that fits beside j
      and k, no two pieces longer than l fit beside j: of any two pieces
      beside j one fits in k's place and the other in l's.
    """
    fixed: list[Fill] = []
    lengths = sorted(counts)

    def largest(room: int) -> int | None:
        return next((s for s in reversed(lengths) if s <= room and counts[s] > 0), None)

    for j in sorted(counts, reverse=True):
        while counts[j] > 0:
            counts[j] -= 1
            room = capacity - j
            k = largest(room)
            two = _smallest(counts, lengths, 2)
            chosen: tuple[int, ...] | None = None
            if k is None:
                chosen = (j,)
            elif k == room or two is None or two > room:
                chosen = (j, k)
            else:
                three = _smallest(counts, lengths, 3)
                if three is None or three > room:
                    counts[k] -= 1
                    l = largest(room - k)
                    counts[k] += 1
                    if l is not None:
                        above = _smallest(counts, lengths, 2, least=l)
                        if above is None or above > room:
                            chosen = (j, k, l)
            counts[j] += 1
            if chosen is None:
                break
            used = Counter(chosen)
            # All these sequences are alike as long as one more piece of each length is left to compare with.
            times = max(1, min(counts[s] // n for s, n in used.items()) - 3)
            if len(chosen) == 1 or k == room:
                times = min(counts[s] // n for s, n in used.items())
            for size, n in used.items():
                counts[size] -= n * times
            fixed.append((chosen, times))
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[Fill]:
    """Pack pieces longest first, each into the fullest sequence that has room for it.

    Sequences filled alike are handled together.  Once a piece is placed, its
    sequence stays the fullest one with room for another piece of that
    length, so it takes as many of them as fit before the next one does.
    """
    open_: dict[int, list[Fill]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in sorted(r for r in open_ if r >= size):
            each = room // size
            groups = open_.pop(room) if left else []
            while groups and left:
                lengths, n = groups.pop()
                full = min(n, left // each)
                if full:
                    open_.setdefault(room - each * size, []).append((lengths + (size,) * each, full))
                    left, n = left - full * each, n - full
                if n and left:
                    open_.setdefault(room - left * size, []).append((lengths + (size,) * left, 1))
                    left, n = 0, n - 1
                if n:
                    groups.append((lengths, n))
            if groups:
                open_.setdefault(room, []).extend(groups)
            if not left:
                break
        each = capacity // size
        if left >= each:
            open_.setdefault(capacity - each * size, []).append(((size,) * each, left // each))
        if left % each:
            open_.setdefault(capacity - left % each * size, []).append(((size,) * (left % each), 1))
    return [fill for groups in open_.values() for fill in groups]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Fill]:
    """How to fill sequences with ``counts`` pieces of each length."""
    rest = Counter({size: n for size, n in counts.items() if n})
    fixed = reduce_by_dominance(rest, capacity)
    return fixed + best_fit(+rest, capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    Returns a row per piece: its document, number and start there, its
    length and the CRC-32 of its ids, the sequence and the offset in it.  A
    null or empty text is one piece that holds the end-of-text id alone.
    Repeated rows are packed as often as they occur.  An empty table gives no
    rows.
    """
    spark = docs.sparkSession
    pieces = written(tokenize_pieces(docs, tokenizer_path, length, doc_id, text), "pieces")
    # At most one row for each length up to ``length``.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, taken = [], 0, Counter()
    for lengths, times in plan_sequences(counts, length):
        offset = 0
        for size in lengths:
            slots.append((size, taken[size], taken[size] + times, sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    slot_table = spark.createDataFrame(
        slots, "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )
    in_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(in_part.select("length", "part", before.alias("before")), ["length", "part"])
    rank = F.col("before") + F.col("place")
    return (
        ranked.withColumn("rank", rank)
        .join(F.broadcast(slot_table), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .select(
            F.col("doc_id").alias(doc_id), "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        )
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document; ``tokenizers`` is the tokenizer folder, by default ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(table(spark, folder, "documents"), path)
