"""Versioned table folders with commit markers.

Jobs never delete or overwrite earlier output. Each run writes a new folder
``<base>/run=<run id>``; once every table of the run is written, an empty
``_COMMITTED`` marker is created in it. Readers take the newest committed
run, so a rerun replaces what readers see, and a run that died half-way is
invisible. Old runs stay for audit until an operator removes them.

Folder listing and marker creation go through the Hadoop file system of the
session, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commit(spark: SparkSession, run_path: str) -> None:
    """Mark a run folder complete."""
    fs, p = _fs(spark, f"{run_path}/{MARKER}")
    fs.create(p, True).close()


def committed_runs(spark: SparkSession, base: str, prefix: str = "run=") -> list[str]:
    """Committed run folders directly below ``base``, oldest first."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                runs.append(f"{base.rstrip('/')}/{name}")
    return sorted(runs)


def latest_run(spark: SparkSession, base: str) -> str | None:
    runs = committed_runs(spark, base)
    return runs[-1] if runs else None


def subfolders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Folders directly below ``base`` whose name starts with ``prefix``."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    return sorted(
        f"{base.rstrip('/')}/{s.getPath().getName()}"
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )
