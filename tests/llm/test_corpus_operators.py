"""Corpus operators against brute force, exact round trips and held-out labels, on made-up rows."""

import hashlib
import io
import itertools
import os
import random
import re
import tracemalloc
import zipfile
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodflow.llm import (
    byte_bpe, components, embeddings, near_duplicates, ngrams, packing, quality, repeated_passages, repetition, sharding,
    suffixes, tables, toxicity, warc,
)
from moodflow.llm.tables import held_out

WORD = re.compile("[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ren", "tü", "sol", "é", "ban"]


def _text(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _texts():
    """Odd texts, exact and edited copies, and a passage that several texts share."""
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "Two words", "two  WORDS", "x " * 300, "é" * 500, "🎉 <|endoftext|>\x1c\x85 it's"]
    for _ in range(12):
        words = _text(rng, rng.randint(60, 200)).split(" ")
        texts += [" ".join(words)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 3)):
            edited = list(words)
            edited[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(edited))
    passage = _text(rng, 70)
    return texts + [f"{_text(rng, 30)} {passage} {_text(rng, 30)}" for _ in range(6)] + [_text(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators also use."""
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, kept int").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repetition_matches_brute_force(docs, nothing):
    def expected(text):
        words = WORD.findall(text or "")
        n = len(words)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(n - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = n < 50 or 100 * len(repeated) > 50 * n
        return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    got = _rows(repetition.repetition_report(docs))
    for i, text in enumerate(_texts()):
        assert got[i][:6] == expected(text)
        assert not (got[i][5] and got[i][6])
    assert repetition.keep_varied_documents(docs).columns == docs.columns
    assert repetition.repetition_report(nothing).count() == 0


def test_repeated_runs_reject_texts_that_short_phrases_do_not():
    words = [f"w{i}" for i in range(100)]
    copied, copied_less = words[:80] + words[:20], words[:88] + words[:12]
    looped, looped_less = words[:72] + words[72:76] * 7, words[:76] + words[76:80] * 6
    texts = [" ".join(t) for t in (copied, copied_less, looped, looped_less, words)]
    failed, kept, covered, longest = (c.to_pylist() for c in repetition.measure(pa.array(texts))[5:])
    assert covered == [40, 24, 28, 24, 0] and longest == [20, 12, 24, 20, 0]
    assert not any(failed)
    assert kept == [False, True, False, True, True]


def test_longest_repeats():
    rng = np.random.default_rng(0)
    for _ in range(100):
        words = rng.integers(1, 4, rng.integers(1, 30)).astype(np.uint64)
        n = len(words)
        common = [[next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n) for j in range(n)] for i in range(n)]
        best = [max((common[i][j] for j in range(n) if j != i), default=0) for i in range(n)]
        assert repetition.longest_repeats(words, np.array([0, n])).tolist() == best


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(300):
        text = np.array([rng.randint(1, 3) for _ in range(rng.randint(0, 40))], int)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


@pytest.mark.parametrize("most", [2000, 1])
def test_repeated_passages_match_brute_force(docs, nothing, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MAX_STRETCHES", most)
    data = [(t or "").encode() for t in _texts()]
    times = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    got = _rows(repeated_passages.removal_report(docs))
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert got[i] == (len(text), gone.sum(), (np.diff(gone.astype(int)) == -1).sum(), hashlib.sha256(kept).hexdigest())
    cut = repeated_passages.remove_repeated_passages(docs)
    assert cut.schema == docs.schema and cut.count() == docs.count()
    assert repeated_passages.removal_report(nothing).count() == 0


def test_texts_cross_to_python_in_small_batches(spark):
    """Memory of a task depends on the bytes of its texts, not on their number."""
    texts = spark.range(400).repartition(1).select("id", F.repeat(F.lit("ä b "), 10_000).alias("text"))
    tables.map_text(texts, lambda column: [column], "same string")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r[0] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 16e6 and max(found) < 6e6


def test_covered_bytes_of_each_text():
    """A repeat that reaches the end of a text leaves the next one alone."""
    data, offsets = np.zeros(700, np.uint8), np.array([0, 250, 250, 700])
    at = [[{"start": 50, "starts": 1}], None, [{"start": 0, "starts": 1}, {"start": 200, "starts": 11}]]
    covered = repeated_passages._covered(data, offsets, pa.array(at))
    assert np.flatnonzero(~covered).tolist() == [*range(50), *range(660, 700)]


def _least_reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    got = _rows(components.components(spark.createDataFrame(links, "a long, b long")))
    for node, least in _least_reachable({n for link in links for n in link}, links).items():
        assert got.get(node, (node,)) == (least,)


def test_near_duplicates_match_brute_force(docs, nothing):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = dict(enumerate(map(shingles, _texts())))
    links = [
        (i, j) for i, j in itertools.combinations(sets, 2)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    least = _least_reachable(sets, links)
    got = _rows(near_duplicates.near_duplicates(docs))
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(least.values()))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_cells_are_compared_in_small_groups(spark, monkeypatch):
    def sizes(rows):
        return rows.groupby("bucket", as_index=False).size().rename(columns={"bucket": "u", "size": "v"})

    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 500)
    monkeypatch.setattr(near_duplicates, "_compare_cells", sizes)
    texts = spark.createDataFrame([(i, f"a b c d e f g {i}") for i in range(400)], "node long, text string")
    fields = "n_shingles long, sum_a long, sum_b long, first array<long>, second array<long>, sketch binary"
    sets = near_duplicates.map_text(texts, near_duplicates._signatures, fields, keep=["node"])
    cells = near_duplicates._mixed(texts.selectExpr("1L AS cell", "0 AS table", "node"), None)
    got = [r["v"] for r in near_duplicates._promising_pairs(cells, sets).collect()]
    assert sum(got) == 400 * 20  # every document once for each of the 20 blocks
    assert max(got) < 2 * 500


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 8))
    rows = [(i, (base[i % 20] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(310, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v, np.float32).astype(float) for i, v, k in rows if i < 300}
    label = {i: k for i, _, k in rows}
    links = [
        (i, j) for i, j in itertools.combinations(unit, 2)
        if label[i] == label[j] and unit[i] @ unit[j] / np.linalg.norm(unit[i]) / np.linalg.norm(unit[j]) >= 0.93
    ]
    count, least = Counter(n for link in links for n in link), _least_reachable(label, links)
    assert links
    assert _rows(embeddings.near_duplicate_vectors(vectors)) == {i: (count[i], least[i], least[i] == i) for i in label}
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_few_probes_find_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LISTS", (64, 64))
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 64))
    vectors = np.repeat(base, 10, 0) + rng.normal(size=(1500, 64)) * 0.26  # cosines around the threshold
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.93).sum(1) - 1
    assert 1000 < expected.sum() < 13_000
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = _rows(embeddings.near_duplicate_vectors(rows))
    found = np.array([got[i][0] for i in range(len(vectors))])
    assert (found <= expected).all() and found.sum() >= 0.99 * expected.sum()
    probed = embeddings.Codebook.fit(unit, 64).probes(unit, np.sqrt(2 - 2 * 0.93))
    assert probed.mean() < 0.2


def test_byte_bpe_matches_a_reference_encoder(docs, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    ranks = byte_bpe.ByteBPE.load(path).ranks
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = _rows(byte_bpe.encode_documents(docs, path))
    for i, text in enumerate(_texts()):
        ids = np.array(other.encode_ordinary(text or ""), "<u4")
        digests = (hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), (text or "").encode()))
        assert got[i] == (len(ids), *digests)
    assert byte_bpe.encode_documents(nothing, path).count() == 0


def test_tokenizer_remembers_a_bounded_number_of_words(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "MEMO_STRETCHES", 40)
    monkeypatch.setattr(packing, "MEMO_WORDS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain, tokenizer = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for start in range(0, 300, 15):
        text = " ".join(f"word{i}, again" for i in range(start, start + 15))
        ids, _ = tokenizer.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(tokenizer._stretches) + len(tokenizer._stretches._old) <= 60
        assert len(tokenizer._words) <= 20


def test_packing_places_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert packing.pack_documents(nothing, path).count() == 0


def test_dominance_keeps_the_optimum():
    def fewest(items, room):
        items, best = sorted(items, reverse=True), [len(items)]

        def place(i, loads):
            if len(loads) >= best[0]:
                return
            if i == len(items):
                best[0] = len(loads)
                return
            for k in {load: k for k, load in enumerate(loads) if load + items[i] <= room}.values():
                place(i + 1, [load + items[i] * (j == k) for j, load in enumerate(loads)])
            place(i + 1, [*loads, items[i]])

        place(0, [])
        return best[0]

    rng = random.Random(2)
    for _ in range(300):
        room = rng.randint(5, 30)
        items = [rng.randint(1, room) for _ in range(rng.randint(1, 8))]
        rest = Counter(items)
        fixed = sum(times for _, times in packing.reduce_by_dominance(rest, room))
        assert fixed + fewest(list((+rest).elements()), room) == fewest(items, room)


def test_shards_are_even_and_gapless(spark, nothing):
    rng = random.Random(4)
    texts = [None, "", *("same text " * 20 for _ in range(1000)), *(_text(rng, rng.randint(1, 60)) for _ in range(2000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(df, shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 1000
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.assign_shards(nothing).count() == 0


def test_archives_round_trip(spark, scratch):
    # Made-up pages.
    html = [None, "", "short", "short", "é" * 80, "é" * 80, "é" * 80, "<p>\r\n\r\n</p>" * 30]
    pages = spark.createDataFrame([(9 - i, None if i == 3 else "http://a/\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = _rows(warc.archive_pages(pages, f"file://{scratch}/archives"))
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = 3 if i in (4, 5) else None
        kind = "response" if first is None else "revisit"
        assert got[9 - i] == (len(data), hashlib.sha256(data).hexdigest(), kind, first)
    assert warc.archive_pages(pages.limit(0), f"file://{scratch}/none").count() == 0


def test_archives_are_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 4 << 20)
    pages = spark.range(8).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.col("id").cast("string"), F.lit(4_000_000)).alias("html"))
    read = warc.archive_pages(pages, f"file://{scratch}/archives")
    assert read.select(F.spark_partition_id()).distinct().count() > 2
    assert read.count() == 8


def test_zip_members_are_located_without_unpacking():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment"
        with archive.open(zipfile.ZipInfo("wide"), "w", force_zip64=True) as member:
            member.write(b"abc")
        archive.writestr("é", b"defg")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
    found = warc.members(out, len(out.getvalue()))
    for name, data in (("wide", b"abc"), ("é", b"defg")):
        start = warc.data_start(out, found[name])
        assert out.getvalue()[start : start + found[name].size] == data
    with pytest.raises(ValueError, match="compressed"):
        warc.data_start(out, found["packed"])


def test_products_over_examples_take_little_memory():
    random = np.random.default_rng(2)
    sizes = random.integers(0, 900, 10_000)
    rows = ngrams.Examples(random.integers(0, 5000, sizes.sum(), np.int32), np.concatenate([[0], np.cumsum(sizes)]))
    by_column, by_row, owner = random.random(5000), random.random(10_000), np.repeat(np.arange(10_000), sizes)
    tracemalloc.start()
    dot, transposed = rows.dot(by_column), rows.transposed_dot(by_row, 5000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < rows.columns.nbytes
    assert (dot == np.bincount(owner, by_column[rows.columns], 10_000)).all()
    assert (transposed == np.bincount(rows.columns, by_row[owner], 5000)).all()


def test_classifiers_on_held_out_documents(spark, nothing):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        bad, toxic, words = i % 3 == 0, i % 4 == 0, _text(rng, 60).split(" ")
        if toxic:
            words[rng.randrange(60)] = rng.choice(["nastyword", "nastyworded", "vileword"])
        rows.append((i, (" ### " if bad else " ").join(words)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (2000, None, None)], "doc_id long, quality int, toxic int")
    for scored, mark in (
        (quality.score_quality(docs, quality.fit_quality(docs, marks)), "quality"),
        (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)), "toxic"),
    ):
        assert scored.count() == len(rows) + 2
        tested = scored.where("held_out").join(marks, "doc_id")
        right = tested.select(F.avg((F.col("predicted") == F.col(mark)).cast("double"))).first()[0]
        assert right > 0.9
        assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert quality.score_quality(nothing, quality.fit_quality(nothing, marks.limit(0))).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, marks.limit(0))).count() == 0
    assert docs.where(held_out(F.col("doc_id"))).count() > 0


def _sketched(texts):
    sizes, *_, sketches = near_duplicates._signatures(pa.array(texts))
    return pd.DataFrame({"n_shingles": sizes.to_pylist(), "sketch": sketches.to_pylist()})


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(4000)]
    ruled_out = 0
    for size in (5, 6, 40, 300, 530, 3000):
        for changed in (0, 1, size // 40, size // 12, size // 3):
            text = list(rng.choice(words, size))
            other = text[: size - changed // 2]  # its sketch may be of half the size
            for at in rng.integers(0, len(other), changed // 2):
                other[at] = "new"
            texts = [" ".join(text), " ".join(other)]
            value, offsets = near_duplicates.shingles(pa.array(texts))
            a, b = set(value[: offsets[1]]), set(value[offsets[1] :])
            rows = _sketched(texts)
            possible = near_duplicates._can_be_similar(rows, rows, np.array([0]), np.array([1]))[0]
            assert possible or 100 * len(a & b) < 75 * len(a | b)
            ruled_out += not possible
    assert ruled_out


@pytest.mark.parametrize("n_words", [600, 2000, 12000])
def test_texts_of_one_template_are_ruled_out(n_words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED_BYTES", 10_000)
    common = [f"w{k}" for k in range(n_words * 3 // 4)]
    rows = _sketched([" ".join(common + [f"{i}x{k}" for k in range(n_words // 4)]) for i in range(40)])  # similarity 0.6
    i, j = np.triu_indices(40, 1)
    assert near_duplicates._can_be_similar(rows, rows, i, j).mean() < 0.02


@pytest.mark.parametrize(("most", "kind"), [(10, "BroadcastHashJoin"), (5, "SortMergeJoin")])
def test_many_ids_are_joined_without_holding_them(spark, monkeypatch, capsys, most, kind):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", most)
    picked = tables.with_ids(spark.range(100), spark.range(10))
    assert picked.count() == 10
    picked.explain()
    assert kind in capsys.readouterr().out
