"""Periodic runs against brute force, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from moodflow.llm import word_runs


def _runs(words, least):
    """Every run by trying all periods in all places."""
    best, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= least:
                best.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, length, p) for (s, length), p in best.items()), key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "é " * 11, "é " * 12, "x " * 3000, "a b " * 6, "a b " * 6 + "a", "a\tb\x1c " * 40]
    for n in [5, 12, 13, 24, 40, 100, 300] * 12:
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n\n"]).join(rng.choices("ab", k=n)))
        words = [f"w{rng.randrange(50)}" for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, max(1, n // 3))
        texts.append(" ".join(words[i if i < start else start + (i - start) % period] for i in range(n)) + rng.choice(["", " "]))
    words = ["a"]
    for _ in range(11):  # no word comes three times as often in a row
        words += ["b" if w == "a" else "a" for w in words]
    return texts + [" ".join(words)]


def test_runs_match_brute_force():
    texts = _texts()
    for batch in (texts, texts[::-1], [t for t in texts for _ in range(2)]):
        for text, got in zip(batch, word_runs.texts_with_runs(pa.array(batch, pa.string()))):
            words = re.findall("[^\x20\x09-\x0D]+", text or "")
            runs = _runs(words, word_runs.MIN_WORDS)
            assert [tuple(r) for r in got.runs.tolist()] == runs
            dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert got.collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_shorter_runs():
    rng = np.random.default_rng(0)
    for _ in range(300):
        words = rng.integers(1, 4, rng.integers(0, 60)).astype(np.uint64)
        got = word_runs.find_runs(words, np.array([0, len(words)]), 2)
        assert [tuple(r[1:]) for r in got.tolist()] == _runs(words.tolist(), 2)


def test_many_comparisons_are_made_in_parts(monkeypatch):
    monkeypatch.setattr(word_runs, "_COMPARED", 8)
    test_shorter_runs()


def test_table_columns(spark):
    rows = [(1, "go on " * 20 + "end", "x"), (2, None, "y"), (2, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    marked = {r["doc_id"]: r for r in word_runs.mark_runs(docs).collect()}
    assert marked[1].collapsed == "go on end" and marked[1].exponent_milli == 20000
    assert [tuple(r) for r in marked[1].runs] == [(0, 40, 2)]
    assert tuple(marked[2])[2:] == (0, None, None, None, None, [], "")
    report = word_runs.run_report(docs).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in report if r.doc_id == 2] == [(2, 0, None, None, None, None, empty, empty)] * 2
    assert next(r for r in report if r.doc_id == 1).runs_sha256 == hashlib.sha256(b"0,40,2\n").hexdigest()
    assert word_runs.run_report(docs.limit(0)).count() == 0
