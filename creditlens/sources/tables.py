"""Readers of the parquet tables the jobs run on.

Each reader selects only the columns the library uses, so column pruning
reaches the scan. Filters applied later (dates, flags) are pushed to the
parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import configure, fit_shuffles, input_bytes

CONTRACT_COLUMNS = [
    "contract_id",
    "client",
    "tenant_id",
    "credit",
    "start_date",
    "end_date",
    "ignore_flag",
    "updated_at",
]
COST_LINE_COLUMNS = ["line_id", "tenant_id", "usage_ts", "amount", "service", "ingested_at"]
RESPONSE_COLUMNS = [
    "response_id",
    "tenant_id",
    "granularity",
    "range_start",
    "range_end",
    "fetched_at",
    "payload",
]
CONTRACT_FILE_COLUMNS = ["file_name", "body", "landed_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Days and months are UTC calendar dates: the session settings are applied
    # before any expression is built on the table.
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract register ``credit_contracts``."""
    return _read(spark, tables_dir, "credit_contracts").select(
        *CONTRACT_COLUMNS
    )


def read_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw usage lines ``cost_lines`` (copies of a line_id included).

    Shuffles of the session get as many partitions as the table needs.
    """
    lines = _read(spark, tables_dir, "cost_lines").select(
        *COST_LINE_COLUMNS
    )
    fit_shuffles(spark, input_bytes(spark, table_path(tables_dir, "cost_lines")))
    return lines


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved usage-summary responses ``usage_responses``."""
    return _read(spark, tables_dir, "usage_responses").select(
        *RESPONSE_COLUMNS
    )


def read_contract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed contract files ``contract_files`` (name, whole text, arrival)."""
    return _read(spark, tables_dir, "contract_files").select(
        *CONTRACT_FILE_COLUMNS
    )


def read_clean_cost_lines(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean cost-line table written by the ingest job, newest run.

    It holds each line once and is partitioned by UTC ``usage_date``, so
    jobs reading it skip the deduplication shuffle and prune dates.
    """
    from creditlens.operators.usage import mark_distinct
    from creditlens.plans.storage import latest_run

    configure(spark)
    run = latest_run(spark, clean_dir)
    if run is None:
        raise FileNotFoundError(f"no committed clean cost-line table below {clean_dir}")
    lines = spark.read.parquet(f"{run}/lines").select(*COST_LINE_COLUMNS, "usage_date")
    fit_shuffles(spark, input_bytes(spark, f"{run}/lines"))
    return mark_distinct(lines)
