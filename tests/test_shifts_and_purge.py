"""Alerts on shifting shares, and removal of deleted statuses.  All rows are made up for the test."""

import datetime as dt
import json
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from moodflow.operators import windows as W
from moodflow.operators.opinions import authors_by_opinion, first_copies
from moodflow.plans import scoring_jobs
from moodflow.sources import statuses as S
from moodflow.streaming import serving as SV

T0 = dt.datetime(2014, 11, 11, 10)


def _expected(messages):
    out = {}
    starts = {t // 10 * 10 - k for t, _ in messages for k in range(0, 60, 10)}
    for start in starts:
        now = Counter(c for t, c in messages if start <= t < start + 60)
        before = Counter(c for t, c in messages if start - 600 <= t < start)
        for label, n in now.items():
            share = n / now.total()
            base = before[label] / before.total() if before else None
            z = (share - base) / math.sqrt(base * (1 - base) / now.total()) if base not in (None, 0, 1) else None
            out[start, label] = (n, now.total(), share, base, z, z is not None and z >= 3)
    return out


def _close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, abs_tol=1e-9)


def test_alerts_are_the_same_however_the_stream_is_cut(spark, scratch):
    rng = random.Random(3)
    messages = [(rng.randrange(3300, 3700), rng.choices("pn", [1, 3])[0]) for _ in range(150)]
    messages += [(rng.randrange(3650, 3700), "p") for _ in range(60)] + [(9000, "p"), (20, "n")]
    expected = _expected(messages)
    assert any(r[-1] for r in expected.values())
    layout = SV.ServingLayout(scratch)
    tables = SV.ServingTables(layout)
    rng.shuffle(messages)  # late ones revise what was written before
    for i in range(2):
        rows = [(T0 + dt.timedelta(seconds=t), label) for t, label in messages[i::2]]
        panes = W.pane_counts(spark.createDataFrame(rows, "ts timestamp, label string"), ["label"])
        panes = panes.withColumn("hour", SV.epoch_hour(F.col("pane_start")))
        tables.panes.append(panes, i)
        SV.refresh_alerts(spark, tables, layout.alerts, panes)
    got = {(int((r.window_start - T0).total_seconds()), r.label): tuple(r)[2:] for r in SV.read_alerts(spark, layout.alerts).collect()}
    assert got.keys() == expected.keys()
    assert all(_close(x, y) for k in got for x, y in zip(got[k], expected[k]))


def test_ids_are_exact(spark):
    big = 2**53 + 1
    lines = [
        f'{{"id": {big}}}', f'{{"id": {big + 1}}}', '{"id": "7"}', '{"id": 7.0}', '{"id": 99999999999999999999}', '{"a": {"id": 7}}', "{bad",
        f'{{"delete": {{"status": {{"id": {big}}}}}}}', '{"delete": {"status": {"id": "8"}}}', '{"delete": {}}',
        f'{{"delete": {{"status": {{"id": {big}}}}}}} junk', None,
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.status_id for r in S.with_status_id(df).collect()] == [big, big + 1] + [None] * 10
    assert [r.status_id for r in S.deleted_ids(df).collect()] == [big]


def test_no_file_keeps_a_deleted_text(spark, sf_small):
    left = scoring_jobs.purge_deleted_statuses(spark, sf_small)
    lines = {r.line_id: r.line for r in spark.read.parquet(os.path.join(sf_small, "status_lines.parquet")).collect()}
    parsed = {}
    for line_id, line in lines.items():
        try:
            parsed[line_id] = json.loads(line)
        except ValueError:
            continue
    deleted = {p["delete"]["status"]["id"] for p in parsed.values() if "delete" in p}
    labelled = {r.line_id: r for r in scoring_jobs.classify_statuses_batch(spark, sf_small).collect()}
    expected = {i: (r.content, r.label) for i, r in labelled.items() if parsed[i].get("id") not in deleted}
    assert {r.line_id: (r.content, r.label) for r in left.collect()} == expected
    assert all(r.status_id == parsed[r.line_id].get("id") for r in left.collect())
    table = left.inputFiles()[0].removeprefix("file://").split("/merged/")[0]
    assert not [f for _, _, files in os.walk(f"{table}/appended") for f in files if f.endswith(".parquet")]
    merged = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/merged")
    assert merged.count() == len(expected)


def test_each_author_has_one_vote(spark):
    rng = random.Random(9)
    rows = [(i, T0 + dt.timedelta(seconds=rng.randrange(1200)), rng.choice([1, 1, 1, 2, 3, 2**53 + 1, 2**53 + 2, None]), rng.choice("np")) for i in range(60)]
    statuses = spark.createDataFrame(rows, "line_id long, received_at timestamp, author long, label string")
    labels = spark.createDataFrame([("n",), ("p",), ("other",)], "label string")
    expected, held = {}, {}
    for _, ts, author, label in sorted((r for r in rows if r[2]), key=lambda r: (r[1], r[0])):
        held[author] = label
        count = Counter(held.values())
        for x in ("n", "p", "other"):
            expected[ts.replace(second=0), x] = (count[x], count[x] / len(held))
    assert {(r.minute, r.label): (r.authors, r.share) for r in authors_by_opinion(statuses, labels).collect()} == expected


def test_first_copy_of_a_line_counts(spark):
    rows = [(5, T0, "a"), (4, T0, "a"), (1, T0 + dt.timedelta(seconds=1), "a"), (7, T0, "b"), (8, T0, None)]
    lines = spark.createDataFrame(rows, "line_id long, received_at timestamp, line string")
    assert {r.line_id for r in first_copies(lines).collect()} == {4, 7, 8}
