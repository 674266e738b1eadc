"""Incremental merges of arriving data into kept tables.

Cost lines arrive in batches (cut by arrival time). Each batch is merged
into a *ledger* kept in a state folder:

``since=<snapshot>/lines/run=<r>/usage_month=<m>/``
    the batch's lines that the ledger did not hold (one row per ``line_id``);
``since=<snapshot>/delta/run=<r>/``
    the run's contribution to the kept table (tenant-day or contract-month
    sums), with a ``_COMMITTED`` marker written last;
``base/run=<snapshot>/``
    a snapshot of everything before: the summed rows, the lines of the months
    that changed, and where the lines of every month lie.

The kept table is the sum of the snapshot and the runs since. A merge looks
at these runs and at the snapshot's lines of the batch's own usage months and
ids, so its cost does not grow with the age of the ledger; ``compact_ledger``
makes a new snapshot.

What a batch is called does not matter: lines already in the ledger are
dropped, wherever they came from, so merging a batch again adds only what is
new in it. An attempt that died before its marker is ignored and redone. Late
lines add to the day or month of their usage, however late they are. Nothing
is ever deleted: runs are new folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import contracts as ops_contracts
from creditlens.operators.usage import MONEY, by_tenant_month, covered_months, distinct_lines, distinct_side_by_side, utc_timestamp
from creditlens.operators.versions import merge_register
from creditlens.plans import defaults, storage
from creditlens.session import TASK_BYTES, work_path
from creditlens.sources.contract_files import scan_contract_files
from creditlens.sources.tables import read_contract_files, read_contracts, read_cost_lines


def arrival_batches(lines: DataFrame, cuts: Sequence[dt.datetime]) -> list[tuple[str, DataFrame]]:
    """Split lines at arrival-time cut points: ``[-inf, c1), [c1, c2), ... [cn, inf)``."""
    bounds = [None, *sorted(cuts), None]
    out = []
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") >= utc_timestamp(lo))
        if hi is not None:
            cond = cond & (F.col("ingested_at") < utc_timestamp(hi))
        out.append((f"b{i:05d}", lines.filter(cond)))
    return out


@dataclass(frozen=True)
class _Ledger:
    """What a ledger consists of at one moment: its snapshot and the runs that are not in it."""

    state: str
    base: str | None
    runs: dict[str, list[str]]  # committed runs by the folder that they lie in
    open_runs: list[tuple[str, str]]  # runs without a marker: dead, or still being written

    @property
    def since(self) -> str:
        return f"since={self.base.rsplit('run=', 1)[1] if self.base else 'start'}"

    def read_runs(self, spark: SparkSession, table: str) -> DataFrame | None:
        found = None
        for folder, runs in self.runs.items():
            rows = spark.read.parquet(f"{self.state}/{folder}/{table}").filter(F.col("run").isin(runs)).drop("run")
            found = rows if found is None else found.unionByName(rows)
        return found


def _ledger(spark: SparkSession, state: str) -> _Ledger:
    base = storage.latest_run(spark, f"{state}/base")
    ledger = _Ledger(state, base, {}, [])
    folder = f"{state}/{ledger.since}/delta"
    found = [(ledger.since, run.rsplit("run=", 1)[1]) for run in storage.subfolders(spark, folder, "run=")]
    if base:
        found += [tuple(row) for row in spark.read.parquet(f"{base}/open").select("folder", "run").collect()]
    for where, run in found:
        if storage.exists(spark, f"{state}/{where}/delta/run={run}/{storage.MARKER}"):
            ledger.runs.setdefault(where, []).append(run)
        else:
            ledger.open_runs.append((where, run))
    return ledger


def _snapshot_lines(spark: SparkSession, ledger: _Ledger, months: Sequence[dt.date] | None = None) -> DataFrame | None:
    """The snapshot's lines, of all usage months or of some."""
    if not ledger.base:
        return None
    folders: dict[str, list[dt.date]] = {}
    for month, folder in spark.read.parquet(f"{ledger.base}/months").select("usage_month", "folder").collect():
        if months is None or month in months:
            folders.setdefault(folder, []).append(month)
    found = None
    for folder, held in folders.items():
        rows = spark.read.parquet(f"{ledger.state}/{folder}").filter(F.col("usage_month").isin(held))
        found = rows if found is None else found.unionByName(rows)
    return found


# Only the newer of Spark's two Parquet readers takes counts from file footers.
FOOTER_COUNTS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@contextmanager
def _merging(spark: SparkSession, more: dict[str, str] | None = None) -> Iterator[None]:
    """Session settings for writing new lines and what is derived from them, and ``more``.

    Joins keep rows where they are if these are dealt by some of the join's keys.
    Shuffled in the order of their tenants, lines need twice as much memory for a
    shuffled byte as others, so a task gets half as many bytes.
    """
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES // 2),
        **(more or {}),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _both(a: DataFrame | None, b: DataFrame | None) -> DataFrame | None:
    return b if a is None else a if b is None else a.unionByName(b)


def merge_batch(
    spark: SparkSession,
    state: str,
    batch: str,
    batch_lines: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    whole_rows: bool = False,
    only_counts: bool = False,
) -> bool:
    """Merge raw lines into the ledger; False if it held all of them already.

    With ``whole_rows`` the ledger keeps every column of the lines. ``derive``
    makes the run's contribution to the kept table out of the new lines; it
    may read what the ledger held before them. If it does no more than count
    the lines of each month, ``only_counts`` lets Spark take the counts from the
    footers of the files.
    """
    day = F.to_date("usage_ts").alias("usage_date")
    share = F.hash("tenant_id").alias("share")  # equal for all lines of a tenant, and much shorter than its id
    columns = batch_lines.columns if whole_rows else ["line_id", "tenant_id", "amount"]
    # The long tenant ids make up most of a line, so the lines are shuffled only
    # once: a tenant's month arrives in one task, where copies are dropped, lines of
    # the ledger are looked up, and the rows are sorted so that their ids pack well.
    dated = batch_lines.select(*columns, day).withColumn("usage_month", F.trunc("usage_date", "month"))
    new = distinct_side_by_side(dated.select("*", share), "usage_month", "share")
    ledger = _ledger(spark, state)
    if ledger.base or ledger.runs:
        # The usage months of this batch and their line ids: a list bounded by the
        # calendar, turned into literal filters on the folders and row groups to read.
        month = F.trunc(day, "month").alias("month")
        spans = batch_lines.groupBy(month).agg(F.min("line_id"), F.max("line_id")).collect()
        prior = _both(_snapshot_lines(spark, ledger, [m for m, *_ in spans]), ledger.read_runs(spark, "lines"))
        if prior is not None and spans:
            of_batch = [(F.col("usage_month") == m) & F.col("line_id").between(low, high) for m, low, high in spans]
            prior = prior.filter(reduce(or_, of_batch)).select("usage_month", share, "line_id")
            new = new.join(prior, ["usage_month", "share", "line_id"], "left_anti")
    run = f"{storage.new_run_id()}-{batch}"
    lines_path = f"{state}/{ledger.since}/lines/run={run}"
    new = new.drop("share").sortWithinPartitions("usage_month", "tenant_id")
    with _merging(spark):
        new.write.partitionBy("usage_month").option("compression", "zstd").parquet(lines_path)
    if not storage.subfolders(spark, lines_path, "usage_month="):
        return False
    delta_path = f"{state}/{ledger.since}/delta/run={run}"
    with _merging(spark, FOOTER_COUNTS if only_counts else None):
        new_lines = spark.read.schema(new.schema).parquet(lines_path)
        derive(new_lines).write.option("compression", "zstd").parquet(delta_path)
    storage.commit(spark, delta_path)
    return True


def ledger_lines(spark: SparkSession, state: str) -> DataFrame | None:
    """All lines of the ledger, each once; None before the first one."""
    ledger = _ledger(spark, state)
    return _both(_snapshot_lines(spark, ledger), ledger.read_runs(spark, "lines"))


def _rows_to_sum(spark: SparkSession, ledger: _Ledger) -> DataFrame | None:
    base = spark.read.parquet(f"{ledger.base}/rows") if ledger.base else None
    return _both(base, ledger.read_runs(spark, "delta"))


def ledger_deltas(spark: SparkSession, state: str) -> DataFrame | None:
    """Rows to sum for the kept table: the snapshot and newer deltas; None before the first merge."""
    return _rows_to_sum(spark, _ledger(spark, state))


def compact_ledger(spark: SparkSession, state: str, keys: list[str], least_runs: int = 1) -> int:
    """Fold the runs since the last snapshot into a new one; returns how many there were.

    The snapshot holds one row per key (numeric columns summed). Lines are
    rewritten for the usage months that the runs touched, in the order of
    their ids; those of other months stay where they are. With fewer than
    ``least_runs`` runs nothing happens. Safe while a merge runs: a run
    without its marker is remembered and counts once it has it. Nothing is
    deleted.
    """
    ledger = _ledger(spark, state)
    n_runs = sum(map(len, ledger.runs.values()))
    if n_runs < max(least_runs, 1):
        return 0
    rows = _rows_to_sum(spark, ledger)
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
    name = f"base/run={storage.new_run_id()}"
    rows.groupBy(*keys).agg(*sums).write.parquet(f"{state}/{name}/rows")
    new = ledger.read_runs(spark, "lines")
    months = [row[0] for row in new.select("usage_month").distinct().collect()]
    lines = _both(_snapshot_lines(spark, ledger, months), new)
    lines.hint("rebalance", "usage_month").sortWithinPartitions("usage_month", "line_id").write.partitionBy("usage_month").parquet(
        f"{state}/{name}/lines"
    )
    places = [(month, f"{name}/lines") for month in months]
    if ledger.base:
        kept = spark.read.parquet(f"{ledger.base}/months").select("usage_month", "folder").collect()
        places += [(month, folder) for month, folder in kept if month not in months]
    spark.createDataFrame(places, "usage_month date, folder string").write.parquet(f"{state}/{name}/months")
    spark.createDataFrame(ledger.open_runs, "folder string, run string").write.parquet(f"{state}/{name}/open")
    storage.commit(spark, f"{state}/{name}")
    return n_runs


def _tenant_days(new_lines: DataFrame) -> DataFrame:
    return by_tenant_month(new_lines).groupBy("tenant_id", "month", "usage_date").agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )


def tenant_day_delta(new_lines: DataFrame) -> DataFrame:
    return _tenant_days(new_lines).drop("month").sortWithinPartitions("tenant_id", "usage_date")


def current_daily_totals(spark: SparkSession, state: str) -> DataFrame:
    """The kept tenant-day table: sum of all committed deltas."""
    deltas = ledger_deltas(spark, state)
    if deltas is None:
        deltas = spark.createDataFrame([], f"tenant_id string, usage_date date, amount {MONEY}")
    by_day = by_tenant_month(deltas).groupBy("tenant_id", "month", "usage_date")
    totals = by_day.agg(F.sum("amount").cast(MONEY).alias("amount"))
    return totals.select(
        "tenant_id",
        F.col("usage_date").cast("timestamp").alias("time_usage_started"),
        F.date_add("usage_date", 1).cast("timestamp").alias("time_usage_ended"),
        F.col("amount").alias("computed_amount"),
    )


def daily_usage_upsert(
    spark: SparkSession,
    tables_dir: str,
    cuts: Sequence[dt.datetime] = defaults.BATCH_CUTS,
    state: str | None = None,
) -> DataFrame:
    """Merge cost lines batch by batch into tenant-day totals; return the totals."""
    state = state or work_path(spark, "daily-usage-ledger")
    for batch, lines in arrival_batches(read_cost_lines(spark, tables_dir), cuts):
        merge_batch(spark, state, batch, lines, tenant_day_delta)
    return current_daily_totals(spark, state)


def contract_month_delta(contracts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def derive(new_lines: DataFrame) -> DataFrame:
        # A list bounded by the calendar, read from the names of the folders.
        months = [row[0] for row in new_lines.select("usage_month").distinct().collect()]
        return covered_months(contracts, _tenant_days(new_lines.filter(F.col("amount").isNotNull())), months)

    return derive


def current_monthly_consumption(spark: SparkSession, state: str) -> DataFrame:
    deltas = ledger_deltas(spark, state)
    if deltas is None:
        deltas = spark.createDataFrame([], f"contract_id string, month date, amount {MONEY}")
    totals = deltas.groupBy("contract_id", "month").agg(F.sum("amount").cast(MONEY).alias("amount"))
    return totals.select(
        "contract_id",
        F.col("month").cast("timestamp").alias("time_usage_started"),
        F.add_months("month", 1).cast("timestamp").alias("time_usage_ended"),
        F.col("amount").alias("computed_amount"),
    )


def monthly_consumption_upsert(
    spark: SparkSession,
    tables_dir: str,
    cuts: Sequence[dt.datetime] = defaults.BATCH_CUTS,
    state: str | None = None,
) -> DataFrame:
    """Merge cost lines batch by batch into contract-month consumption."""
    state = state or work_path(spark, "monthly-consumption-ledger")
    active = ops_contracts.active_contracts(read_contracts(spark, tables_dir))
    derive = contract_month_delta(active)
    for batch, lines in arrival_batches(read_cost_lines(spark, tables_dir), cuts):
        merge_batch(spark, state, batch, lines, derive)
    return current_monthly_consumption(spark, state)


def contract_register_upsert(
    spark: SparkSession, tables_dir: str, register_dir: str | None = None
) -> DataFrame:
    """Merge valid landed contract files into the register; return the result.

    The merged register is written as a new committed run below
    ``register_dir`` (it replaces the previous run for readers), and the
    quarantined files are written beside it. Rerunning with the same files
    gives the same register.
    """
    register_dir = register_dir or work_path(spark, "contract-register")
    scan = scan_contract_files(read_contract_files(spark, tables_dir))
    current = storage.latest_run(spark, register_dir)
    register = (
        spark.read.parquet(f"{current}/register") if current else read_contracts(spark, tables_dir)
    )
    merged = merge_register(register, scan.contracts)
    run = f"{register_dir}/run={storage.new_run_id()}"
    merged.write.parquet(f"{run}/register")
    scan.quarantine.write.parquet(f"{run}/quarantine")
    storage.commit(spark, run)
    return spark.read.parquet(f"{run}/register")


def write_clean_lines(lines: DataFrame, path: str) -> None:
    """Write each line once, partitioned by UTC usage date.

    One shuffle deals the lines by ranges of date, tenant and id: copies of a
    line meet, a large day is split among several tasks and small days share
    one, so files have a bounded size and a lost task redoes a bounded amount
    of work. Sorted by tenant, the long tenant ids take little room.
    """
    ranges = lines.withColumn("usage_date", F.to_date("usage_ts")).repartitionByRange("usage_date", "tenant_id", "line_id")
    clean = distinct_lines(ranges).sortWithinPartitions("usage_date", "tenant_id")
    clean.write.partitionBy("usage_date").option("compression", "zstd").parquet(path)


def cost_line_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw cost lines into a clean table with each line once.

    Writes the table (partitioned by usage date) and a one-row report of how
    many repeated copies were dropped, then returns the clean table.
    """
    out_dir = out_dir or work_path(spark, "clean-cost-lines")
    raw = read_cost_lines(spark, tables_dir)
    run = f"{out_dir}/run={storage.new_run_id()}"
    write_clean_lines(raw, f"{run}/lines")
    clean = spark.read.parquet(f"{run}/lines")
    report = spark.createDataFrame(
        [(raw.count(), clean.count())], "input_rows long, written_rows long"
    ).withColumn("copies_dropped", F.col("input_rows") - F.col("written_rows"))
    report.write.parquet(f"{run}/report")
    storage.commit(spark, run)
    return clean.select("line_id", "tenant_id", "usage_ts", "amount", "service", "ingested_at")
