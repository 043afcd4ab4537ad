"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the split pattern.  A minimal perfect hash
over the vocabulary resolves pre-tokens that are tokens themselves with one
probe.  Any other pre-token starts as a linked list of bytes; a heap yields
the adjacent pair of lowest rank, leftmost first, until no pair can merge.
The ids equal those of any encoder that merges by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from moodflow.llm.memo import Memo
from moodflow.llm.tables import map_text, table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, letters, digits and other symbols, each with one space before, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pre-token never runs from a visible character into white space, so these stretches are encoded independently.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

FIELDS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PerfectHash:
    """A minimal perfect hash: each of n keys has its own slot from 0 to n-1.

    Keys fall into small buckets.  Each bucket, largest first, gets the first
    displacement that sends its keys to free slots; buckets of one key are
    given the slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        buckets: dict[int, list[int]] = {}
        for k, h in enumerate(hashes):
            buckets.setdefault(h % n, []).append(k)
        self._shift = [0] * n
        self.slots: list[int] = [-1] * n
        by_size = sorted(buckets.items(), key=lambda item: (-len(item[1]), item[0]))
        free = None
        for bucket, members in by_size:
            if len(members) == 1:
                free = free if free is not None else (i for i in range(n) if self.slots[i] < 0)
                slot = next(free)
                self._shift[bucket] = -slot - 1
                self.slots[slot] = members[0]
                continue
            shift = 1
            while True:
                wanted = {self._slot(hashes[k], shift) for k in members}
                if len(wanted) == len(members) and all(self.slots[s] < 0 for s in wanted):
                    break
                shift += 1
            self._shift[bucket] = shift
            for k in members:
                self.slots[self._slot(hashes[k], shift)] = k

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) * (2 * shift + 1) >> 13) % self.size

    def __call__(self, key: bytes) -> int:
        """The only key number that can equal ``key``; the caller compares."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self._shift[h % self.size]
        return self.slots[-shift - 1 if shift < 0 else self._slot(h, shift)] if shift else 0


class ByteBPE:
    """Encoder and decoder for a file of base64 tokens with their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tokens = list(ranks)
        self._ids = list(ranks.values())
        self._whole = PerfectHash(self._tokens)
        self._bytes = {i: t for t, i in ranks.items()}
        self._stretches, self._words = Memo(1_000_000), Memo(1_000_000)

    @classmethod
    def load(cls, path: str) -> "ByteBPE":
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def _merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        rank, n = self.ranks.get, len(word)
        after = list(range(1, n + 2))  # where the part that starts here ends and the next one starts; 0: no part
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two parts has merged with another one since
            after[middle] = 0
            after[i] = end
            if end < n:
                before[end] = i
                if (r := rank(word[i : after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            left = before[i]
            if left >= 0 and (r := rank(word[left:end])) is not None:
                heappush(heap, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i : after[i]]])
            i = after[i]
        return ids

    def _word(self, piece: str) -> bytes:
        word = piece.encode()
        k = self._whole(word)
        ids = [self._ids[k]] if self._tokens[k] == word else self._merge(word)
        self._words[piece] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        memo, words = self._stretches, self._words
        stretches = _STRETCH.findall(text)
        for stretch in memo.missing(set(stretches)):
            memo[stretch] = b"".join([words.get(w) or self._word(w) for w in self._pattern.findall(stretch)])
        ids = b"".join(map(memo.__getitem__, stretches))
        memo.rotate()
        words.rotate()
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteBPE:
    """One encoder for each worker process."""
    return ByteBPE.load(path)


def encode_documents(
    docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every text.

    With ``with_ids`` the ids themselves follow as ``ids``, an array column.
    One row per input row; a null text counts as empty and has no tokens.
    ``ranks_path`` must be readable on every executor.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        bpe = _encoder(ranks_path)
        encoded = [bpe.encode(t or "") for t in texts.to_pylist()]
        out = [
            pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
            pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
            pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded], pa.string()),
        ]
        if with_ids:
            out.append(pa.array([np.frombuffer(ids, "<u4").astype(np.int32) for ids in encoded], pa.list_(pa.int32())))
        return out

    fields = FIELDS + (", ids array<int>" if with_ids else "")
    return map_text(docs.select(doc_id, text), compute, fields, text, keep=[doc_id])


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    folder_of_ranks = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_documents(table(spark, folder, "documents"), os.path.join(folder_of_ranks, RANKS_FILE))
