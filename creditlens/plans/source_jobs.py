"""Jobs over landed contract files and saved usage responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.responses import response_reconciliation as reconcile
from creditlens.operators.versions import contract_versions as versions
from creditlens.plans import storage
from creditlens.session import work_path
from creditlens.sources import contract_files, responses
from creditlens.sources.tables import (
    read_clean_cost_lines,
    read_contract_files,
    read_contracts,
    read_cost_lines,
    read_responses,
)


def _write_quarantine(spark: SparkSession, rows: DataFrame, out_dir: str) -> None:
    run = f"{out_dir.rstrip('/')}/quarantine/run={storage.new_run_id()}"
    rows.write.parquet(run)
    storage.commit(spark, run)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """What the newest run of a job set aside below ``out_dir``, or None."""
    run = storage.latest_run(spark, f"{out_dir.rstrip('/')}/quarantine")
    return spark.read.parquet(run) if run else None


def contract_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed contract rows of the valid landed config files.

    Config files that failed to parse are written below ``out_dir`` with the
    reasons; see :func:`read_quarantine`.
    """
    files = read_contract_files(spark, tables_dir)
    quarantine = contract_files.scan_contract_files(files).quarantine
    _write_quarantine(spark, quarantine, out_dir or work_path(spark, "contract-scan"))
    return contract_files.contract_scan(files)


def contract_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = contract_files.scan_contract_files(read_contract_files(spark, tables_dir)).contracts
    return versions(read_contracts(spark, tables_dir), parsed)


def usage_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per bucket of the saved responses.

    Responses whose payload is not valid JSON are written below ``out_dir``;
    see :func:`read_quarantine`.
    """
    saved = read_responses(spark, tables_dir)
    quarantine = responses.flatten_responses(saved).quarantine
    _write_quarantine(spark, quarantine, out_dir or work_path(spark, "usage-items"))
    return responses.usage_items(saved)


def response_usage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.current_buckets(read_responses(spark, tables_dir))


def response_reconciliation(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    saved = read_responses(spark, tables_dir)
    lines = read_clean_cost_lines(spark, clean_dir) if clean_dir else read_cost_lines(spark, tables_dir)
    return reconcile(responses.current_buckets(saved), lines, responses.usage_items(saved))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input row set aside as invalid, with its source and reason.

    One table for operators: contract config files that failed to parse and
    saved responses whose payload is not valid JSON.
    """
    files = contract_files.scan_contract_files(read_contract_files(spark, tables_dir)).quarantine.select(
        F.lit("contract_files").alias("source"), F.col("file_name").alias("item"), "reason"
    )
    payloads = responses.flatten_responses(read_responses(spark, tables_dir)).quarantine.select(
        F.lit("usage_responses").alias("source"), F.col("response_id").cast("string").alias("item"), "reason"
    )
    return files.unionByName(payloads)
