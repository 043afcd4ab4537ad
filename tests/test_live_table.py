"""Live tables: every row once, whatever happens to their files."""

import os

import pytest
from pyspark.sql import functions as F

from moodflow.streaming import live_table as L
from moodflow.streaming import versions as V

ROWS = [(i, f"part {i % 3}:00", f"text {i}") for i in range(30)]


@pytest.fixture()
def table(spark, scratch):
    table = L.LiveTable(scratch, "id bigint, text string", "part", "string")
    for batch_id in range(3):
        _append(spark, table, batch_id)
    return table


def _append(spark, table, batch_id):
    rows = [r for r in ROWS if r[0] % 5 == batch_id]
    table.append(spark.createDataFrame(rows, "id bigint, part string, text string").repartition(2), batch_id)


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def _upto(batch_id):
    return [r[0] for r in ROWS if r[0] % 5 <= batch_id]


def test_rows_stay_single_through_rewrites(spark, table):
    before = table.read(spark)
    assert table.rewrite(spark, 1) == 3
    assert _ids(before) == _ids(table.read(spark)) == _upto(2)  # a reader that began earlier still finds its files
    _append(spark, table, 3)
    _append(spark, table, 1)  # a batch delivered again after it was merged
    assert _ids(table.read(spark)) == _upto(3)
    table.rewrite(spark, 3)
    assert table.remove_replaced(spark) > 0
    rows = table.read(spark).select("id", "part", "text", "batch_id", "file").collect()
    assert sorted(tuple(r)[:3] for r in rows) == [r for r in ROWS if r[0] % 5 <= 3]
    assert all(r.batch_id == r.id % 5 for r in rows)
    assert len({r.file for r in rows}) == len({r.part for r in rows}) == 3
    stored = [f for _, _, files in os.walk(table.path) for f in files if f.endswith(".parquet")]
    assert len(stored) == 3 + 2  # merged parts and two live lists
    assert table.rewrite(spark, 3) == 0


def test_a_rewrite_that_stops_changes_nothing(spark, table, monkeypatch):
    table.rewrite(spark, 0)
    monkeypatch.setattr(L, "mark_complete", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.rewrite(spark, 2, change=lambda rows: rows.where("id < 5"))
    assert _ids(table.read(spark)) == _upto(2)
    monkeypatch.undo()
    table.rewrite(spark, 2, change=lambda rows: rows.where("part != 'part 0:00'"))
    left = [i for i in _upto(2) if i % 3]
    assert _ids(table.read(spark)) == left
    table.remove_replaced(spark)
    assert _ids(table.read(spark)) == left


def test_only_parts_with_wanted_rows_are_rewritten(spark, table):
    table.rewrite(spark, 2)
    files = {r.part: r.file for r in table.read(spark).collect()}
    change = lambda rows: rows.withColumn("text", F.when(F.col("id") == 6, "new").otherwise(F.col("text")))
    assert table.rewrite(spark, 2, change, where=F.col("id") == 6) == 1
    rows = table.read(spark).collect()
    assert {r.id: r.text for r in rows} == {i: "new" if i == 6 else f"text {i}" for i in _upto(2)}
    changed = {r.part for r in rows if r.file != files[r.part]}
    assert changed == {"part 0:00"}


def test_other_processes_files_are_not_removed(spark, table):
    other = L.LiveTable(table.path, table.schema, table.part, table.part_type)
    other.rewrite(spark, 2)
    assert other.remove_replaced(spark) == 0
    assert _ids(other.read(spark)) == _upto(2)


def test_large_parts_get_more_files(spark, table, monkeypatch):
    monkeypatch.setattr(L, "FILE_ROWS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.rewrite(spark, 2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    counts = {r.part: (r.n, r.files) for r in table.read(spark).groupBy("part").agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")).collect()}
    assert all(files <= 1 + n / 3 for n, files in counts.values())
    assert any(files > 1 for _, files in counts.values())


def test_parts_are_looked_up_by_name_or_by_one_listing(spark, scratch):
    table = L.LiveTable(scratch, "id bigint", "part")
    assert table.read(spark, [1]).count() == table.read(spark).count() == table.rewrite(spark, 5) == 0
    table.append(spark.range(40).withColumn("part", F.col("id") % 4), 0)
    table.rewrite(spark, 0)
    table.append(spark.range(40, 80).withColumn("part", F.col("id") % 4), 1)
    assert _ids(table.read(spark, [1, 9])) == [i for i in range(80) if i % 4 == 1]
    assert _ids(table.read(spark, list(range(1, 100)))) == [i for i in range(80) if i % 4]


def test_versions(spark, scratch):
    assert V.newest_version(spark, scratch) == (None, 0)
    os.makedirs(V.version_path(scratch, 3))
    V.mark_complete(spark, scratch, 1)
    assert V.newest_version(spark, scratch) == (1, 4)
    assert V.complete_versions(spark, scratch) == [1]


def test_an_unwritten_table_is_read_without_python_workers(spark, scratch):
    rows = L.LiveTable(os.path.join(scratch, "t"), "x bigint", "part").read(spark)
    assert rows.columns == ["x", "batch_id", "part", "file"] and rows.count() == 0
    assert "ExistingRDD" not in rows._jdf.queryExecution().toString()
