"""Periodic runs: stretches of words that repeat themselves with a fixed period.

A square is a stretch of words that follows itself at once.  Squares are
caught as the words come in.  Whenever a block of ``size`` words (a power of
two, aligned) is complete, it becomes a catcher for squares of ``2 * size -
1`` to ``4 * size - 2`` words a half: the first half of any such square holds
a whole block, which must come again one period later.  The words appended
after the block are compared with it.  Where it comes again, the match is
drawn out to both sides, and if it is as long as the period, all squares in
it merge into one run.

The words of many texts are appended together and the comparisons of one
block size are made in one step, so each size costs a few NumPy operations.
Blocks are compared by names that are equal for equal blocks: a 64-bit hash
of the names of their two halves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame

from moodflow.llm.tables import map_text
from moodflow.llm.words import find_words, mix, text_bytes

# Shortest run in words.
MIN_WORDS = 12

RUN_FIELDS = (
    "n_runs long, start long, length long, period long, exponent_milli long, "
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Comparisons of one block size that are made at once.
_COMPARED = 1 << 22


def _block_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the blocks of 1, 2, 4, … words that start at each word, up to the first size over ``longest``.

    Blocks that reach over the end have names of their own.
    """
    names, size = [words], 1
    while size <= longest:
        last = names[-1]
        longer = mix(np.arange(len(last), dtype=np.uint64) + np.uint64(size << 40))
        if size < len(last):
            longer[:-size] = mix(last[:-size] * np.uint64(0xD1342543DE82EF95) + last[size:])
        names.append(longer)
        size *= 2
    return names


def _catch(names: np.ndarray, size: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that come again within the reach of their catcher, among words before ``end``: starts and periods.

    Of neighbouring blocks that come again with the same period only the first is returned.
    """
    starts, periods = [], []
    least, reach = 2 * size - 1, 2 * size
    # Names past the end are padded with zeros, which no block has.
    padded = np.concatenate([names[:end], np.zeros(least + reach + size, np.uint64)])
    n_blocks = -(-end // size)
    step = max(1, _COMPARED // reach)
    before = np.zeros(reach, bool)
    for first in range(0, n_blocks, step):
        n = min(step, n_blocks - first)
        at = padded[first * size :]
        later = as_strided(at[least:], (n, reach), (size * at.itemsize, at.itemsize), writeable=False)
        same = later == at[: n * size : size, None]
        fresh = same.copy()
        fresh[1:] &= ~same[:-1]
        fresh[0] &= ~before
        before = same[-1]
        block, offset = np.nonzero(fresh)
        starts.append((first + block) * size)
        periods.append(offset + least)
    return np.concatenate(starts), np.concatenate(periods)


def _draw_out(names: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretch around ``start`` in which every word comes again after ``period``."""
    low, high, n = start.copy(), start.copy(), len(names[0])
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        later = np.minimum(high + period, n - 1)
        high += size * ((name[high] == name[later]) & (high + period < n))
        earlier = np.maximum(low - size, 0)
        low -= size * ((name[earlier] == name[np.minimum(earlier + period, n - 1)]) & (low >= size))
    return low, high


def find_runs(words: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in texts given as word hashes: rows of text, start in the text, length and smallest period.

    A run has at least ``min_words`` words and two periods, and no
    neighbouring word extends it.  Rows are in the order of text, start and period.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")  # long blocks then concern the first words only
    sizes = lengths[order] + 1
    begins = np.cumsum(sizes) - sizes
    # A word of its own ends each text, so that no match crosses into the next.
    joined = mix(np.arange(int(sizes.sum()), dtype=np.uint64) + np.uint64(1 << 63))
    source = np.repeat(offsets[:-1][order] - begins, lengths[order])
    place = np.flatnonzero(~np.isin(np.arange(len(joined)), begins + sizes - 1, assume_unique=True))
    joined[place] = words[place + source]

    longest = int(lengths.max(initial=0))
    names = _block_names(joined, longest)
    found, size = [np.zeros((0, 4), np.int64)], 1
    while 2 * (2 * size - 1) <= longest:
        texts = int(np.searchsorted(-sizes, -2 * (2 * size - 1), side="left"))
        end = int(begins[texts - 1] + sizes[texts - 1]) if texts else 0
        if end:
            start, period = _catch(names[size.bit_length() - 1], size, end)
            low, high = _draw_out(names, start, period)
            text = np.searchsorted(begins, low, side="right") - 1
            whole = (high - low >= np.maximum(period, min_words - period)) & (high + period < begins[text] + sizes[text])
            found.append(np.stack([text, low - begins[text], high - low + period, period], 1)[whole])
        size *= 2
    runs = np.concatenate(found)
    runs[:, 0] = order[runs[:, 0]]
    # A stretch that repeats with a period does so with its multiples.
    runs = runs[np.lexsort(runs.T[::-1])]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


@dataclass
class TextRuns:
    """The runs of one text, and the text with every run cut down to its first period."""

    runs: np.ndarray
    collapsed: bytes

    @property
    def longest(self) -> tuple[int, int, int] | None:
        """Start, length and period of the longest run; of equally long ones the first, then that of smallest period."""
        return min(map(tuple, self.runs.tolist()), key=lambda r: (-r[1], r[0], r[2]), default=None)


def texts_with_runs(texts: pa.Array, min_words: int = MIN_WORDS) -> list[TextRuns]:
    """Find the runs of every text.  The collapsed text has its kept words joined by one space."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    runs = find_runs(words.hashes, words.offsets, min_words)

    # A word goes if a run holds it after its first period.
    change = np.zeros(len(words.starts) + 1, np.int64)
    first = words.offsets[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)

    # A kept word is copied with the byte behind it, made a space, unless it is the last of its text.
    bounds = np.searchsorted(kept, words.offsets)
    spaced = np.ones(len(kept), bool)
    spaced[bounds[1:][np.diff(bounds) > 0] - 1] = False
    copied = np.zeros(len(data) + 1, np.int8)
    copied[words.starts[kept]] = 1
    out = np.append(data, np.uint8(0x20))
    ends = words.ends[kept]
    out[ends[spaced]] = 0x20
    np.add.at(copied, ends + spaced, -1)
    inside = np.cumsum(copied, dtype=np.int8)[:-1].astype(bool)
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets]
    collapsed = out[:-1][inside].tobytes()

    of_text = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    return [
        TextRuns(runs[of_text[i] : of_text[i + 1], 1:], collapsed[sizes[i] : sizes[i + 1]]) for i in range(len(texts))
    ]


def _summary(found: list[TextRuns]) -> list[pa.Array]:
    """``n_runs``, then start, length, period and thousandths of periods of the longest run."""
    best = [t.longest or (None,) * 3 for t in found]
    columns = [[len(t.runs) for t in found], *map(list, zip(*best)), [b[0] if b[0] is None else 1000 * b[1] // b[2] for b in best]]
    return [pa.array(c, pa.int64()) for c in columns]


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the runs of each text, the longest of them, and the text without its repetitions.

    A null or empty text has no runs; its collapsed text is empty.  Columns
    of the input with the name of a new one are replaced.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = texts_with_runs(texts)
        runs = [[dict(zip(("start", "length", "period"), r)) for r in t.runs.tolist()] for t in found]
        return [*_summary(found), pa.array(runs, run_type), pa.array([t.collapsed.decode() for t in found], pa.string())]

    return map_text(docs, compute, RUN_FIELDS, text)


def run_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document the longest run, and digests of all its runs and of the collapsed text.

    Runs are digested as lines of ``start,length,period``.
    """
    fields = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = texts_with_runs(texts)
        lines = ["".join(f"{s},{n},{p}\n" for s, n, p in t.runs.tolist()) for t in found]
        digests = ([hashlib.sha256(x.encode()).hexdigest() for x in lines], [hashlib.sha256(t.collapsed).hexdigest() for t in found])
        return [*_summary(found), *(pa.array(d, pa.string()) for d in digests)]

    return map_text(docs, compute, fields, text, keep=[doc_id], limit=4 << 20)
