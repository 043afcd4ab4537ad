"""Jobs compared with their equivalent SQL run in DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from moodflow.plans import corpus_jobs, ingest_jobs, stream_jobs

PAIRS = [
    (corpus_jobs.scan_delimited_corpus, corpus_jobs.SCAN_DELIMITED_CORPUS_SQL),
    (corpus_jobs.clean_text, corpus_jobs.CLEAN_TEXT_SQL),
    (corpus_jobs.convert_delimited_corpus, corpus_jobs.CONVERT_DELIMITED_CORPUS_SQL),
    (corpus_jobs.corpus_validation_report, corpus_jobs.CORPUS_VALIDATION_REPORT_SQL),
    (ingest_jobs.scan_statuses, ingest_jobs.SCAN_STATUSES_SQL),
    (ingest_jobs.filter_statuses, ingest_jobs.FILTER_STATUSES_SQL),
    (ingest_jobs.split_created_at, ingest_jobs.SPLIT_CREATED_AT_SQL),
    (ingest_jobs.project_envelope, ingest_jobs.PROJECT_ENVELOPE_SQL),
    (ingest_jobs.status_rejects, ingest_jobs.STATUS_REJECTS_SQL),
    (ingest_jobs.status_language_mix, ingest_jobs.STATUS_LANGUAGE_MIX_SQL),
    (stream_jobs.redelivered_records, stream_jobs.REDELIVERED_RECORDS_SQL),
    (stream_jobs.cross_record_duplicates, stream_jobs.CROSS_RECORD_DUPLICATES_SQL),
    (stream_jobs.partition_key_skew, stream_jobs.PARTITION_KEY_SKEW_SQL),
    (stream_jobs.shard_throughput, stream_jobs.SHARD_THROUGHPUT_SQL),
    (stream_jobs.late_records, stream_jobs.LATE_RECORDS_SQL),
]
TABLES = ("corpus_lines", "status_lines", "stream_records", "stream_shards", "xml_files")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_equivalent_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
