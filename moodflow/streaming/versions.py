"""Numbered versions in a folder, of which readers see only complete ones.

A version is written to ``v=<number>`` and then marked by one small file.
Creating that file is the single step that switches readers over.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def file_system(spark: SparkSession, path: str):
    """The (possibly remote) file system of ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, root = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []


def version_path(folder: str, version: int) -> str:
    return os.path.join(folder, f"v={version}")


def is_complete(spark: SparkSession, folder: str, version: int) -> bool:
    """Whether ``version`` is written and may be read."""
    return path_exists(spark, os.path.join(version_path(folder, version), COMPLETE_MARKER))


def mark_complete(spark: SparkSession, folder: str, version: int) -> None:
    """Let readers see ``version``."""
    fs, marker = file_system(spark, os.path.join(version_path(folder, version), COMPLETE_MARKER))
    fs.create(marker, True).close()


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name[2:]) for name in folder_names(spark, folder) if name.startswith("v="))


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """All versions under ``folder`` that are complete, ascending."""
    return [v for v in _versions(spark, folder) if is_complete(spark, folder, v)]


def newest_version(spark: SparkSession, folder: str) -> tuple[int | None, int]:
    """The newest complete version, if any, and a number above all that were begun."""
    begun = _versions(spark, folder)
    newest = next((v for v in reversed(begun) if is_complete(spark, folder, v)), None)
    return newest, max(begun, default=-1) + 1
