"""The chain of stages on made-up documents: what is bad goes, what is clean stays whole."""

import os
import random

import pytest

import corpus_pipeline

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "e", "ban", "dor", "vi"]


def _words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The ids and texts that go into each stage and come out of it, and the packed pieces."""
    rng, texts, labels = random.Random(8), {}, {}
    for i in range(400):
        bad = i % 4 == 0
        texts[i], labels[i] = (" ### " if bad else " ").join(_words(rng, 80)), int(not bad)
    texts[1000] = " ".join(_words(rng, 20))  # too short
    texts[1001] = " ".join(_words(rng, 10) * 20)  # repeats itself
    long = _words(rng, 300)
    texts[1002], texts[1003] = " ".join(long), " ".join([*long[:150], "edited", *long[151:]])
    passage = " ".join(_words(rng, 60))
    for i in (1004, 1005):
        texts[i] = " ".join([*_words(rng, 60), passage, *_words(rng, 60)])
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(labels.items()), "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen = [texts]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text"]
        seen.append({r.doc_id: r.text for r in docs.collect()})
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    return labels, passage, seen, packed


def test_bad_documents_go_and_clean_ones_stay(stages):
    labels, _, (texts, varied, good, unique, _), _ = stages
    assert texts.keys() - varied.keys() == {1000, 1001}
    clean = {i for i, label in labels.items() if label}
    gone = varied.keys() - good.keys()
    assert len(gone & clean) <= 3 and len(labels.keys() - clean - gone) <= 3
    assert good.keys() - unique.keys() == {1003} & good.keys()


def test_passages_are_cut_and_other_texts_stay_whole(stages):
    _, passage, (*_, unique, cut), _ = stages
    assert cut.keys() == unique.keys()
    changed = {i for i in cut if cut[i] != unique[i]}
    assert changed == {1004, 1005} & cut.keys()
    assert all(passage not in cut[i] for i in changed)


def test_every_document_is_packed(stages):
    *_, (*_, cut), packed = stages
    assert {r.doc_id for r in packed} == cut.keys()
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 4096
    assert len(filled) <= 1 + sum(filled.values()) // 4000
