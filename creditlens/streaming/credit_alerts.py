"""Credit alerts from a stream of cost lines, each sent once.

Every micro-batch is merged into the ledger of the cost-line streams. A run's
contribution is a few rows to add up, told apart by ``level``:

* ``SPENT``: what contracts spent up to the last finished instant;
* ``WAITING``: what arrived at the newest instant at which any contract spent.
  More lines of the same instant may follow in the next batch, so it is settled
  once a later one is seen; then the rows are taken back by their negative;
* a percentage: an alert, with the time and the spend at that time.

Lines, spend and alerts become visible with one commit marker. A batch that is
repeated after a crash therefore neither loses an alert nor sends it again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.alerts import covered_arrivals, first_crossings
from creditlens.operators.usage import MONEY
from creditlens.plans import merge_jobs, storage
from creditlens.streaming import cost_lines

LEVELS = (50, 80, 100)
KEYS = ["contract_id", "level", "at"]
ROWS = f"contract_id string, level int, at timestamp, amount {MONEY}"
SPENT, WAITING = 0, -1


def _state(spark: SparkSession, sink_dir: str) -> DataFrame:
    rows = merge_jobs.ledger_deltas(spark, sink_dir)
    if rows is None:
        return spark.createDataFrame([], ROWS)
    return rows.groupBy(*KEYS).agg(F.sum("amount").cast(MONEY).alias("amount"))


def _new_alerts(contracts: DataFrame, spend: DataFrame, state: DataFrame, levels: Sequence[int]) -> DataFrame:
    sent = state.filter(F.col("level") > SPENT).select("contract_id", "level")
    found = first_crossings(contracts, spend, state.filter(F.col("level") == SPENT), levels)
    return found.join(sent, ["contract_id", "level"], "left_anti").select(*KEYS, "amount")


def _contribution(contracts: DataFrame, sink_dir: str, levels: Sequence[int]) -> Callable[[DataFrame], DataFrame]:
    def derive(new_lines: DataFrame) -> DataFrame:
        spark = new_lines.sparkSession
        state = _state(spark, sink_dir)
        waiting = state.filter((F.col("level") == WAITING) & (F.col("amount") != 0))
        arrived = covered_arrivals(contracts, new_lines, waiting)
        # Kept beside the ledger, since every part below needs it: the lines are read and meet their contracts once.
        path = f"{sink_dir}/arrivals/run={storage.new_run_id()}"
        arrived.sortWithinPartitions("contract_id", "at").write.option("compression", "zstd").parquet(path)
        arrived = spark.read.schema(arrived.schema).parquet(path)
        # One scalar: the newest instant at which a contract spent, which may not be complete yet.
        newest = F.timestamp_micros(F.lit(arrived.agg(F.unix_micros(F.max("at"))).first()[0]).cast("long"))
        open_at = F.when(F.col("at") == newest, F.col("at"))
        sums = arrived.filter(F.col("at") <= newest).groupBy("contract_id", open_at.alias("at")).agg(F.sum("amount").cast(MONEY).alias("amount"))
        level = F.when(F.col("at").isNull(), SPENT).otherwise(WAITING)
        parts = [
            sums.select("contract_id", level.alias("level"), "at", "amount"),
            waiting.select(*KEYS, (-F.col("amount")).cast(MONEY).alias("amount")),
            _new_alerts(contracts, arrived.filter(F.col("at") < newest), state, levels),
        ]
        return parts[0].union(parts[1]).union(parts[2])

    return derive


def start_credit_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    contracts: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    levels: Sequence[int] = LEVELS,
    available_now: bool = False,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert once when a contract's spend first reaches each percentage of its credit.

    ``contracts`` is a static table (the active register). Lines are expected
    in the order of their arrival times, however late their usage is; how the
    stream is cut into batches makes no difference. A later refund takes no
    alert back.
    """
    return cost_lines.start_merging(
        spark,
        landing_dir,
        sink_dir,
        checkpoint_dir,
        _contribution(contracts, sink_dir, levels),
        KEYS,
        whole_rows=True,
        available_now=available_now,
        interval=interval,
        files_per_trigger=files_per_trigger,
    )


def read_credit_alerts(spark: SparkSession, sink_dir: str, contracts: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """All alerts so far, with those of the newest instant as if nothing more came at it."""
    state = _state(spark, sink_dir)
    waiting = state.filter((F.col("level") == WAITING) & (F.col("amount") != 0)).select("contract_id", "at", "amount")
    alerts = state.filter(F.col("level") > SPENT).select(*KEYS, "amount").union(_new_alerts(contracts, waiting, state, levels))
    return alerts.select("contract_id", "level", F.col("at").alias("reached_at"), F.col("amount").alias("consumed"))
