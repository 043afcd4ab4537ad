"""Text cleaning and analysis as column expressions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions import text as T


def _apply(spark, texts, fn, out="out"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[out] for r in df.select("i", fn(F.col("t")).alias(out)).orderBy("i").collect()]


def test_tokenize_words(spark):
    got = _apply(spark, [
        "John's cats are NOT running!",
        "I don't love it :)",
        "@bob_x #happy e-mail",
        "see http://t.co/abc gr8 3.5 U.S.A.",
        "good.bad end.5 a:b",
        "",
        None,
        "JOHN’S ___ x",
    ], T.tokenize_words)
    assert got == [
        ["john", "cats", "are", "not", "running"],
        ["i", "don't", "love", "it"],
        ["bob_x", "happy", "e", "mail"],
        ["see", "http", "t.co", "abc", "gr8", "3.5", "u.s.a"],
        ["good.bad", "end", "5", "a:b"],
        [],
        [],
        ["john", "x"],
    ]


def test_long_tokens_are_dropped(spark):
    long_word = "a" * 256
    assert _apply(spark, [f"ok {long_word} {'b' * 255}"], T.tokenize_words) == [["ok", "b" * 255]]


def test_analyze_matches_worked_examples(spark):
    got = _apply(spark, [
        "John's cats are NOT running!",
        "I don't love it :)",
        "@bob_x #happy e-mail",
        "see http://t.co/abc gr8 3.5 U.S.A.",
        "good.bad end.5 a:b",
        "",
    ], T.analyze)
    assert got == [
        ["john", "cat", "run"],
        ["i", "don't", "love"],
        ["bob_x", "happi", "e", "mail"],
        ["see", "http", "abc"],
        ["end", "a:b"],
        [],
    ]


def test_stopwords_only_the_33(spark):
    df = spark.createDataFrame([(["not", "good", "you", "i", "the", "don't", "their"],)], "t array<string>")
    assert df.select(T.remove_stopwords(F.col("t"))).first()[0] == ["good", "you", "i", "don't"]
    assert len(T.STOP_WORDS) == 33


def test_numeric_drop(spark):
    df = spark.createDataFrame([(["gr8", "3.5", "t.co", "good.bad", "a:b", "http", "bob_x", "٣"],)], "t array<string>")
    assert df.select(T.drop_numeric_terms(F.col("t"))).first()[0] == ["a:b", "http", "bob_x", "٣"]


def test_clean_text_cases(spark):
    got = _apply(spark, ['I "love"   this', 'a"b', "", "\t x \r\n y \x0b", "  ’curly’  "], T.clean_text)
    assert got == ["I love this", "ab", "", "x y", "’curly’ "]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from('ab "\t\n\r\x0b\x0c’é'), max_size=12), min_size=1, max_size=5))
def test_clean_text_is_idempotent_and_matches_python(spark, texts):
    once = _apply(spark, texts, T.clean_text)
    twice = _apply(spark, once, T.clean_text)
    assert once == twice
    ws = " \t\n\r\x0b\x0c"
    expected = []
    for t in texts:
        s = t.replace('"', "")
        parts, cur = [], ""
        for ch in s:
            if ch in ws:
                if cur:
                    parts.append(cur)
                cur = ""
            else:
                cur += ch
        if cur:
            parts.append(cur)
        expected.append(" ".join(parts))
    assert once == expected


def test_a_worker_remembers_a_bounded_number_of_stems():
    stem = T._stem_cached
    for i in range(60_000):
        stem(f"word{i}")
    assert stem.cache_info().currsize <= 50_000
    stem.cache_clear()


def test_stemming_keeps_nulls_and_empty_lists(spark):
    rows = [(1, ["running", None, "cats"]), (2, None), (3, []), (4, ["cats"])]
    df = spark.createDataFrame(rows, "k int, t array<string>").coalesce(1)
    got = df.where("k > 0").select("k", T.stem_terms(F.col("t")).alias("t"))
    assert {r.k: r.t for r in got.collect()} == {1: ["run", None, "cat"], 2: None, 3: [], 4: ["cat"]}
