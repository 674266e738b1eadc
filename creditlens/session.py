"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Shuffled bytes that adaptive execution gives to one task. Cost lines repeat long
# tenant ids, which a shuffle compresses well: a task that removes copies and sorts
# needs about twenty times as much memory as it reads.
TASK_BYTES = 16 * 1024 * 1024

# Bytes of a table for each partition of its shuffles: dealt by tenant and day,
# lines take up to three times the room that they have in the table.
TABLE_BYTES_PER_PARTITION = 8 * 1024 * 1024

# Bytes of a table that one task reads. A well-packed cost line takes ten bytes in a
# file and 150 in memory, where tasks sort lines before a shuffle.
SCAN_BYTES = 32 * 1024 * 1024

# Settings every job expects: UTC calendar, adaptive execution (runtime
# broadcast of small join sides, partition coalescing, skew-join splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work tables and streaming checkpoints live below it, so that they survive
    the loss of any executor. A local-mode session (one machine) without the
    setting gets a fresh scratch folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="creditlens-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
            "before running jobs that keep work tables or stream state"
        )
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def size_shuffles(spark: SparkSession, input_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Set the shuffle partition count for an input of ``input_bytes``.

    The first shuffle of every job (the deduplication of cost lines) moves
    about as many bytes as it reads, so it gets one partition per
    ``target_bytes`` of input, at least two per core. Adaptive execution
    then merges partitions that turn out small (its advisory size is set to
    the same target) and splits skewed join partitions. Returns the count.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(2 * cores, -(-input_bytes // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return partitions


def fit_shuffles(spark: SparkSession, table_bytes: int) -> int:
    """Let shuffles of a table start with enough partitions for tasks that fit in memory.

    Adaptive execution merges small partitions into tasks of ``TASK_BYTES``
    but leaves large ones whole, and a task that outgrows its memory spills
    its rows to disk. So the number grows with the table, and is never less
    than ``spark.sql.shuffle.partitions``. Returns it.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(least, -(-table_bytes // TABLE_BYTES_PER_PARTITION))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return partitions


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files below ``paths`` (a file-system listing, no scan)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return int(total)
