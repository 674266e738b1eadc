"""Structured Streaming over cost lines landing as parquet files.

Lines arrive in any order, any time after their usage, and may arrive more
than once. Every micro-batch is merged into a ledger (see
:mod:`creditlens.plans.merge_jobs`): lines that the ledger holds are dropped,
the others are reduced to sums per day or month and added. So a line counts
once however late it comes, no state grows with the lateness allowed, and a
line with a wrong date far in the future affects nothing but its own day.

A query that stops restarts from its checkpoint folder. A micro-batch that
is repeated after a crash finds its lines in the ledger and adds nothing; one
that died before its commit marker is ignored and redone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.usage import MONEY
from creditlens.plans import merge_jobs

COST_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("usage_ts", T.TimestampType()),
        T.StructField("amount", T.DecimalType(18, 6)),
        T.StructField("service", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


DAILY_KEYS = ["tenant_id", "usage_date"]
CONTRACT_KEYS = ["contract_id", "month"]

# Merged micro-batches after which a stream folds its ledger into a new snapshot.
SNAPSHOT_AFTER = 60


def start_merging(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    derive: Callable[[DataFrame], DataFrame],
    keys: list[str],
    whole_rows: bool,
    available_now: bool,
    interval: str | None,
    files_per_trigger: int | None,
    only_counts: bool = False,
) -> StreamingQuery:
    """Merge every micro-batch of landed files into the ledger at ``state_dir``.

    ``derive`` makes rows with ``keys`` and numbers to add up; see
    :func:`creditlens.plans.merge_jobs.merge_batch`, also for ``only_counts``.
    """
    reader = spark.readStream.schema(COST_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_jobs.merge_batch(batch.sparkSession, state_dir, f"e{epoch:09d}", batch, derive, whole_rows, only_counts)
        merge_jobs.compact_ledger(batch.sparkSession, state_dir, keys, SNAPSHOT_AFTER)

    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    when = {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}
    return writer.trigger(**when).start()


def _lines_per_month(new_lines: DataFrame) -> DataFrame:
    return new_lines.groupBy("usage_month").agg(F.count(F.lit(1)).alias("n_lines"))


def start_clean_line_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each arriving line once to a clean table, partitioned by usage month."""
    return start_merging(
        spark,
        landing_dir,
        out_dir,
        checkpoint_dir,
        _lines_per_month,
        ["usage_month"],
        True,
        available_now,
        interval,
        files_per_trigger,
        only_counts=True,
    )


def read_clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table written by :func:`start_clean_line_stream`."""
    lines = merge_jobs.ledger_lines(spark, out_dir)
    if lines is None:
        return spark.createDataFrame([], COST_LINE_SCHEMA)
    return lines.select(*COST_LINE_SCHEMA.fieldNames())


def start_daily_usage_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep tenant-day spend totals current as lines arrive."""
    derive = merge_jobs.tenant_day_delta
    return start_merging(
        spark, landing_dir, sink_dir, checkpoint_dir, derive, DAILY_KEYS, False, available_now, interval, files_per_trigger
    )


def read_daily_usage(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current tenant-day totals."""
    return merge_jobs.current_daily_totals(spark, sink_dir)


def compact_daily_usage(spark: SparkSession, sink_dir: str) -> int:
    """Fold the sink of :func:`start_daily_usage_stream` so that reads stay small."""
    return merge_jobs.compact_ledger(spark, sink_dir, DAILY_KEYS)


def start_contract_consumption_stream(
    spark: SparkSession,
    landing_dir: str,
    contracts: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running consumed amount of each contract as lines arrive.

    ``contracts`` is a static table (the active register). Lines are summed
    per tenant and day before they meet it, so a tenant with a large share of
    the lines brings one row a day to the join.
    """
    derive = merge_jobs.contract_month_delta(contracts)
    return start_merging(
        spark, landing_dir, sink_dir, checkpoint_dir, derive, CONTRACT_KEYS, False, available_now, interval, files_per_trigger
    )


def compact_contract_consumption(spark: SparkSession, sink_dir: str) -> int:
    """Fold the sink of :func:`start_contract_consumption_stream` so that reads stay small."""
    return merge_jobs.compact_ledger(spark, sink_dir, CONTRACT_KEYS)


def read_contract_consumption(spark: SparkSession, sink_dir: str, contracts: DataFrame) -> DataFrame:
    """Consumed and remaining credit of each contract; without usage so far, 0 is consumed."""
    deltas = merge_jobs.ledger_deltas(spark, sink_dir)
    if deltas is None:
        deltas = spark.createDataFrame([], "contract_id string, amount decimal(38,6)")
    sums = deltas.groupBy("contract_id").agg(F.sum("amount").cast(MONEY).alias("consumed"))
    joined = contracts.select("contract_id", "credit").join(sums, "contract_id", "left")
    credit = F.col("credit").cast("double")
    consumed = F.coalesce(F.col("consumed").cast("double"), F.lit(0.0))
    return joined.select(
        "contract_id", credit.alias("credit"), consumed.alias("consumed"), (credit - consumed).alias("balance")
    )
