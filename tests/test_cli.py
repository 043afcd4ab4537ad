"""The command line runs a named job and writes its result."""

import os

import pytest

from moodflow.__main__ import main


def test_job_writes_result_and_refuses_existing_output(spark, sf_small, scratch):
    out = os.path.join(scratch, "skew")
    main(["job", "stream_jobs.partition_key_skew", sf_small, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 20 and sorted(r["rank"] for r in rows) == list(range(1, 21))
    with pytest.raises(Exception):
        main(["job", "stream_jobs.partition_key_skew", sf_small, "--out", out])
    main(["job", "stream_jobs.partition_key_skew", sf_small, "--out", out, "--overwrite"])
    assert spark.read.parquet(out).count() == 20
