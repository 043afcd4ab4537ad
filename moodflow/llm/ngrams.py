"""N-gram indicators of texts, for the linear classifiers.

A token is a run of letters and digits or a run of other visible characters,
in lower case for A-Z.  An n-gram is known by a 64-bit hash of its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import map_text, written
from moodflow.llm.words import _LOWER, _SPACE, SpanHasher, mix, text_bytes

# 0: white space, 1: letters, digits and everything beyond ASCII, 2: other characters.
_CLASS = np.full(256, 1, np.uint8)
_CLASS[[b for b in range(128) if not chr(b).isalnum()]] = 2
_CLASS[_SPACE] = 0
# Stand-ins for the shapes "a a a" and "a x a y a", whatever the tokens are.
_SHAPES = np.array([0x51A9E1, 0x51A9E2], np.uint64)


@dataclass(frozen=True)
class Kind:
    """Which indicators a text gets: n-grams of up to ``longest`` tokens, and more if asked for.

    ``stems`` lists lengths in bytes; a longer token also counts by its
    beginning of that length.  ``shapes`` adds one indicator for a token three
    times in a row and one for a token at three alternate places.
    """

    longest: int = 1
    stems: tuple[int, ...] = ()
    shapes: bool = False


def ngrams(texts: pa.Array, wanted: Kind) -> tuple[np.ndarray, np.ndarray]:
    """The distinct indicators of each text: hashes, and where each text's hashes start."""
    data, offsets = text_bytes(texts)
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _CLASS[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[1:-1][starts] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    text = np.searchsorted(offsets, starts, "right") - 1
    hasher = SpanHasher(_LOWER[data])
    token = hasher(starts, ends)
    hashes, owners = [token], [text]
    run = token
    for n in range(2, wanted.longest + 1):
        run = mix(run[:-1] * np.uint64(3) + token[n - 1 :])
        whole = text[n - 1 :] == text[: len(run)]
        hashes.append(run[whole])
        owners.append(text[n - 1 :][whole])
    for size in wanted.stems:
        long_ = ends - starts > size
        hashes.append(mix(hasher(starts[long_], starts[long_] + size) + np.uint64(size)))
        owners.append(text[long_])
    if wanted.shapes:
        word = kind[1:-1][starts] == 1 if len(data) else real
        for step, shape in zip((1, 2), _SHAPES, strict=True):
            a, b, c = (slice(k * step, len(token) - (2 - k) * step) for k in range(3))
            if len(token) > 2 * step:
                hit = (token[a] == token[b]) & (token[b] == token[c]) & (text[a] == text[c]) & word[a]
                owners.append(text[a][hit])
                hashes.append(np.full(hit.sum(), shape))
    value, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[fresh].view(np.int64), owner[fresh]
    return value, np.searchsorted(owner, np.arange(len(texts) + 1))


# Entries of sparse rows that a product works on at once.
BLOCK_ENTRIES = 1 << 18


@dataclass
class Examples:
    """Texts as sparse rows: column numbers, and where each row starts.

    Products go over the rows block by block, so that they need little room
    beside the rows themselves.
    """

    columns: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of rows, with the sizes of the rows and their column numbers."""
        start = 0
        while start < len(self):
            end = max(start + 1, int(np.searchsorted(self.offsets, self.offsets[start] + BLOCK_ENTRIES, "right")) - 1)
            columns = self.columns[self.offsets[start] : self.offsets[end]].astype(np.int64)
            yield slice(start, end), np.diff(self.offsets[start : end + 1]), columns
            start = end

    def take(self, places: np.ndarray) -> Examples:
        """The rows at ``places``, in that order."""
        sizes = np.diff(self.offsets)[places]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        columns = np.empty(offsets[-1], self.columns.dtype)
        for to, place in enumerate(places):
            columns[offsets[to] : offsets[to + 1]] = self.columns[self.offsets[place] : self.offsets[place + 1]]
        return Examples(columns, offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self))
        for rows, sizes, columns in self._blocks():
            out[rows] = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[columns], len(sizes))
        return out

    def transposed_dot(self, values: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros(width)
        for rows, sizes, columns in self._blocks():
            np.add.at(out, columns, np.repeat(values[rows], sizes))
        return out


def find_known(value: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, its place in the sorted vocabulary and whether it is there."""
    if not len(vocabulary):
        return np.zeros(len(value), np.int64), np.zeros(len(value), bool)
    place = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
    return place, vocabulary[place] == value


def sample_rows(
    docs: DataFrame, chosen: DataFrame, doc_id: str, text: str, kind: Kind, least: int, counted: str = "true"
) -> tuple[pa.Table, Examples, np.ndarray]:
    """The documents a classifier is fitted on, their known n-grams as sparse rows, and the vocabulary.

    ``chosen`` lists a bounded number of documents in ``doc_id``.  The
    vocabulary holds the n-grams found in at least ``least`` of those that
    meet the condition ``counted``.  The other n-grams, most by far, never
    leave the executors.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        value, offsets = ngrams(texts, kind)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(value, pa.int64()))]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = written(map_text(rows, compute, "grams array<long>", keep=chosen.columns), "sample")
    found = rows.where(counted).select(F.explode("grams").alias("gram")).groupBy("gram").count()
    vocabulary = np.sort(found.where(F.col("count") >= least).select("gram").toPandas()["gram"].to_numpy(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def numbered(grams: pd.Series) -> pd.Series:
        places = (find_known(value, shared.value) for value in grams)
        return pd.Series([place[known].astype(np.int32) for place, known in places], dtype=object)

    sample = rows.select(*chosen.columns, numbered("grams").alias("columns")).toArrow()
    lists = sample.column("columns")
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    return sample.drop_columns("columns"), Examples(pc.list_flatten(lists).to_numpy(), offsets), vocabulary


@dataclass
class LinearScorer:
    """A fitted linear model over n-gram indicators that gives a probability."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    kind: Kind = Kind()

    def scores(self, texts: pa.Array) -> np.ndarray:
        value, offsets = ngrams(texts, self.kind)
        total = np.zeros(len(value) + 1)
        place, known = find_known(value, self.vocabulary)
        hits = np.zeros(len(value))
        hits[known] = self.weights[place[known]]
        np.cumsum(hits, out=total[1:])
        return 1 / (1 + np.exp(-np.clip(total[offsets[1:]] - total[offsets[:-1]] + self.bias, -500, 500)))


def score_texts(docs: DataFrame, model: LinearScorer, threshold: float, text: str, keep: list[str]) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the sample's vocabulary at most

    def compute(texts: pa.Array) -> list[pa.Array]:
        score = shared.value.scores(texts)
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return map_text(docs, compute, "score double, predicted int", text, keep=keep)
