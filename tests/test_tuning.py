"""Cross-validated settings against models built one by one in plain Python, on a made-up corpus."""

import math
import random
from collections import Counter, defaultdict

from moodflow.operators import tuning


def _predict(train, terms, min_df, s):
    ids, n, per_class = defaultdict(set), len(train), Counter(r[4] for r in train)
    for _, _, _, doc_id, _, words in train:
        for w in words:
            ids[w].add(doc_id)
    kept = {w: n / len(d) for w, d in ids.items() if len(d) >= min_df}

    def weights(words):
        count = Counter(w for w in words if w in kept)
        return {w: c / count.total() * kept[w] for w, c in count.items()}

    sums = defaultdict(float)
    for _, _, _, _, label, words in train:
        for w, x in weights(words).items():
            sums[label, w] += x
    scores = {}
    for label, rows in per_class.items():
        total = sum(x for (c, _), x in sums.items() if c == label)
        scores[label] = math.log(rows + s) - math.log(n + len(per_class) * s)
        for w, x in weights(terms).items():
            scores[label] += x * (math.log(sums.get((label, w), 0) + s) - math.log(total + len(ids) * s))
    return min(scores, key=lambda c: (-scores[c], c), default=None)


def _check(spark, rows):
    schema = "file_id long, record_no int, fold int, doc_id string, label string, terms array<string>"
    got = {(r.min_df, r.smoothing): r for r in tuning.cross_validate(spark.createDataFrame(rows, schema)).collect()}
    correct = {
        (m, s): sum(_predict([t for t in rows if t[2] != r[2]], r[5], m, s) == r[4] for r in rows)
        for m in tuning.MIN_DFS for s in tuning.SMOOTHINGS
    }
    assert {k: (r.tested, r.correct) for k, r in got.items()} == {k: (len(rows), n) for k, n in correct.items()}
    order = sorted(correct, key=lambda k: (-correct[k], k))
    assert [k for k, _ in sorted(got.items(), key=lambda kr: kr[1].rank)] == order
    return correct


def test_settings_match_separate_models(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        label = rng.choice(["positive", "positive", "negative", "odd"])
        pool = [f"{label[0]}{rng.randrange(9)}", f"w{rng.randrange(12)}", f"rare{rng.randrange(60)}"]
        words = rng.choices(pool, k=rng.randrange(0, 7))
        rows.append((i % 23, i, (i % 23) % 5, str(i - i % 7 % 2), label, words))  # some ids repeat
    assert len(set(_check(spark, rows).values())) > 1


def test_rows_of_one_fold_are_wrong(spark):
    assert set(_check(spark, [(5, i, 0, str(i), "positive", ["a"]) for i in range(4)]).values()) == {0}
    nothing = spark.createDataFrame([], "file_id long, record_no int, fold int, doc_id string, label string, terms array<string>")
    assert [(r.tested, r.correct, r.accuracy) for r in tuning.cross_validate(nothing).collect()] == [(0, 0, None)] * 12
