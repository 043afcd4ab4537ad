"""Quality rules on how much a text repeats itself.

Every text gets a suffix array over its words.  Neighbours in suffix order
share a longest common prefix, and the larger of a suffix's two values is the
length of the longest repeated run that starts there: the deepest interval of
common prefixes that holds the suffix.  The union of those runs is the
repeated part of the text.  A text is rejected when that part, or its longest
repeat alone, is too large a share of its words.

Many texts are handled together: ranks start from (text, word), so suffixes
of different texts never compare as equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodflow.llm.tables import free_name, map_text, table
from moodflow.llm.words import SpanHasher, find_words, per_text, text_bytes

# Repeated runs shorter than this many words are ordinary phrases.
MIN_REPEAT_WORDS = 5
# Largest share of a text's words that repeated runs may cover.  Every word of
# such a run lies in a repeated three-word phrase too, and those may cover half
# of the words, so only a lower share than that makes a difference.
MAX_COVERED = 0.3
# Largest share of a text's words that its longest repeated run may have.  Two
# separate copies of a longer run cover too much anyway; this limit is for
# loops, where a run overlaps its own copy.
MAX_LONGEST = 0.2

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_words long, longest_repeat long"
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the values, equal ones alike."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), np.int64)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(fresh)
    return ranks


def longest_repeats(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that its text holds twice.

    ``words`` are 64-bit word hashes and ``offsets`` the start of each text.
    Ranks of runs of 1, 2, 4, ... words come from sorting pairs of ranks
    (prefix doubling) until all suffixes differ.  They also give the common
    prefix of neighbouring suffixes, by trying run lengths from the longest.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][text]
    levels = [_dense(_dense(words) + text * (n + 1))]
    open_ = np.flatnonzero(np.bincount(levels[0])[levels[0]] > 1)
    while len(open_):
        last, step = levels[-1], 1 << (len(levels) - 1)
        after = open_ + step
        tail = np.where(after < end[open_], last[np.minimum(after, n - 1)], 0)
        # Only suffixes that still tie are sorted; their new ranks stay within the old one's room.
        order = np.lexsort((tail, last[open_]))
        a, b = last[open_][order], tail[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        place = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        if len(levels) == 1:
            # From here on a rank is the number of suffixes before the group, which leaves room to split it.
            counts = np.bincount(last)
            last = (np.cumsum(counts) - counts)[last] + 1
            a = last[open_][order]
        first = np.ones(len(order), bool)
        first[1:] = a[1:] != a[:-1]
        within = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        ranks = last.copy()
        ranks[open_[order]] = a + within[place][group]
        levels.append(ranks)
        sizes = np.bincount(group)
        open_ = np.sort(open_[order][sizes[group] > 1])
    order = np.argsort(levels[-1], kind="stable")
    i, j = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    same = text[i] == text[j]
    for k in range(len(levels) - 1, -1, -1):
        ranks = levels[k]
        hit = same & (i < end[order[:-1]]) & (j < end[order[1:]])
        hit &= ranks[np.minimum(i, n - 1)] == ranks[np.minimum(j, n - 1)]
        common += hit * (1 << k)
        i += hit * (1 << k)
        j += hit * (1 << k)
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def _union(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any span."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    closed = (ends > starts) & (data[ends - 1] == 0x0A)
    text = np.searchsorted(offsets, starts, "right") - 1
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text = starts[filled], (ends - closed)[filled], text[filled]
    hashes = SpanHasher(data)(starts, ends)
    order = np.lexsort((hashes, text))
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][again], minlength=len(offsets) - 1)


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns in ``FIELDS`` for an array of texts."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    n = np.diff(words.offsets)
    in_word = np.zeros(len(data) + 1, np.int64)
    in_word[words.starts] += 1
    np.subtract.at(in_word, words.ends, 1)
    chars = per_text((np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80), offsets)
    longest = longest_repeats(words.hashes, words.offsets)
    trigrams = np.flatnonzero(longest >= 3)
    repeated = per_text(_union(trigrams, np.full(len(trigrams), 3), len(longest)), words.offsets)
    runs = np.flatnonzero(longest >= MIN_REPEAT_WORDS)
    covered = per_text(_union(runs, longest[runs], len(longest)), words.offsets)
    top = np.zeros(len(n), np.int64)
    np.maximum.at(top, words.text_of, longest)
    failed = (n < 50) | (100 * repeated > 50 * n)
    kept = ~failed & (covered <= MAX_COVERED * n) & (top <= MAX_LONGEST * n)
    lines = _duplicate_lines(data, offsets, words.starts)
    symbols = per_text(_SYMBOL[data], offsets)
    return [pa.array(x) for x in (n, chars, symbols, lines, repeated, failed, kept, covered, top)]


def repetition_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether the rules keep it.

    One row per input row.  A null or empty text has no words and fails, as
    does any text under 50 words.  Repeated rows are judged alike, each on its
    own text.  Columns other than the two named ones are not read.
    """
    return map_text(docs.select(doc_id, text), measure, FIELDS, text, keep=[doc_id])


def keep_varied_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    verdict = free_name(docs, "varied")

    def judge(texts: pa.Array) -> list[pa.Array]:
        return [measure(texts)[6]]

    return map_text(docs, judge, f"{verdict} boolean", text).where(verdict).select(*docs.columns)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by how much of it repeats."""
    return repetition_report(table(spark, folder, "documents"))
