"""Writing the credit report: four tables per report date.

The report of a date is the monthly consumption, the trailing daily usage,
the forecast detail and the statistics of every active contract. The whole
tables are the all-client report; the rows of one ``contract_id`` are that
client's report.

Layout: ``<out>/as_of=<date>/run=<run id>/<table>/`` with a ``_COMMITTED``
marker per run. A rerun for the same date writes a new run that replaces the
earlier one for readers (:func:`read_report`); nothing is appended to or
deleted from an earlier run.

The forecast detail is computed from the daily usage, and the statistics from
the monthly and forecast tables, all *as written*. So the cost lines are
scanned once in full (monthly) and once over the two-month lookback.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.calendar import lookback_window
from creditlens.operators.contracts import active_contracts
from creditlens.operators.forecast import detail_from_history, forecast_detail
from creditlens.operators.report import ReportParts, consumed_totals, statistics_from_parts
from creditlens.operators.responses import bucket_consumption, bucket_history
from creditlens.operators.usage import monthly_consumption, trailing_daily_usage
from creditlens.plans import defaults, storage
from creditlens.session import work_path
from creditlens.sources.contract_files import scan_contract_files
from creditlens.sources.responses import current_buckets, flatten_responses
from creditlens.sources.tables import (
    read_clean_cost_lines,
    read_contract_files,
    read_contracts,
    read_cost_lines,
    read_responses,
)

def _lines(spark: SparkSession, tables_dir: str, clean_dir: str | None) -> DataFrame:
    return read_clean_cost_lines(spark, clean_dir) if clean_dir else read_cost_lines(spark, tables_dir)


REPORT_TABLES = ["monthly_consumption", "trailing_daily_usage", "forecast_detail", "contract_statistics"]


@dataclass
class Report:
    """The four report tables of one run, read back from storage."""

    monthly_consumption: DataFrame
    trailing_daily_usage: DataFrame
    forecast_detail: DataFrame
    contract_statistics: DataFrame


def _read_run(spark: SparkSession, run: str) -> Report:
    return Report(*[spark.read.parquet(f"{run}/{t}") for t in REPORT_TABLES])


def write_report_tables(
    spark: SparkSession, contracts: DataFrame, lines: DataFrame, as_of: dt.date, out_dir: str
) -> Report:
    """Write the four tables for ``contracts`` (already active) at ``as_of``."""
    lower, upper = lookback_window(as_of)
    monthly = monthly_consumption(contracts, lines)
    return _write_tables(spark, contracts, monthly, trailing_daily_usage(contracts, lines, lower, upper), as_of, out_dir)


def _write_tables(
    spark: SparkSession, contracts: DataFrame, monthly: DataFrame, daily: DataFrame, as_of: dt.date, out_dir: str
) -> Report:
    run = f"{out_dir.rstrip('/')}/as_of={as_of.isoformat()}/run={storage.new_run_id()}"
    # Rows are clustered by contract inside each file, so a client's rows
    # are contiguous for readers filtering on contract_id.
    monthly.sortWithinPartitions("contract_id").write.parquet(f"{run}/monthly_consumption")
    daily.sortWithinPartitions("contract_id").write.parquet(f"{run}/trailing_daily_usage")
    history = spark.read.parquet(f"{run}/trailing_daily_usage")
    detail_from_history(contracts, history, as_of).sortWithinPartitions("contract_id").write.parquet(
        f"{run}/forecast_detail"
    )
    parts = ReportParts(
        consumed=consumed_totals(spark.read.parquet(f"{run}/monthly_consumption")),
        detail=spark.read.parquet(f"{run}/forecast_detail"),
    )
    statistics_from_parts(contracts, parts, as_of).sortWithinPartitions("contract_id").write.parquet(
        f"{run}/contract_statistics"
    )
    storage.commit(spark, run)
    return _read_run(spark, run)


def read_report(spark: SparkSession, out_dir: str, as_of: dt.date) -> Report | None:
    """The newest committed report of a date, or None."""
    run = storage.latest_run(spark, f"{out_dir.rstrip('/')}/as_of={as_of.isoformat()}")
    return _read_run(spark, run) if run else None


def write_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    out_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Write the report of all active register contracts; return the statistics."""
    out_dir = out_dir or work_path(spark, "credit-report")
    contracts = active_contracts(read_contracts(spark, tables_dir))
    report = write_report_tables(spark, contracts, _lines(spark, tables_dir, clean_dir), as_of, out_dir)
    return report.contract_statistics


def credit_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    out_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """End to end: parse landed contract files, then write the report.

    Invalid files are quarantined beside the report (``quarantine`` table,
    file name and reason) and not reported; contracts flagged exactly
    ``true`` are skipped.
    """
    out_dir = out_dir or work_path(spark, "credit-report")
    scan = scan_contract_files(read_contract_files(spark, tables_dir))
    quarantine_run = f"{out_dir}/quarantine/run={storage.new_run_id()}"
    scan.quarantine.write.parquet(quarantine_run)
    storage.commit(spark, quarantine_run)
    contracts = active_contracts(scan.contracts)
    report = write_report_tables(spark, contracts, _lines(spark, tables_dir, clean_dir), as_of, out_dir)
    return report.contract_statistics


def response_credit_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The credit report where no cost lines exist, only saved answers of the usage service.

    Consumption comes from the saved monthly buckets, each at its full
    amount, and the forecast from the daily ones; neither stands in for the
    other. Config files and payloads that cannot be read are written to
    ``quarantine`` and ``payload_quarantine`` below ``out_dir`` with what is
    wrong, and the four report tables as by :func:`write_report`.
    """
    out_dir = (out_dir or work_path(spark, "response-credit-report")).rstrip("/")
    scan = scan_contract_files(read_contract_files(spark, tables_dir))
    saved = read_responses(spark, tables_dir)
    for name, rows in {"quarantine": scan.quarantine, "payload_quarantine": flatten_responses(saved).quarantine}.items():
        run = f"{out_dir}/{name}/run={storage.new_run_id()}"
        rows.write.parquet(run)
        storage.commit(spark, run)
    contracts = active_contracts(scan.contracts)
    buckets = current_buckets(saved)
    monthly, daily = bucket_consumption(contracts, buckets), bucket_history(contracts, buckets, as_of)
    return _write_tables(spark, contracts, monthly, daily, as_of, out_dir).contract_statistics


@dataclass
class ClientReport:
    """One client's statistics row and its detail rows."""

    statistics: DataFrame
    monthly_consumption: DataFrame
    trailing_daily_usage: DataFrame
    forecast_detail: DataFrame


def first_active_contract(spark: SparkSession, tables_dir: str) -> str | None:
    """The lowest active ``contract_id`` in binary order (default client)."""
    row = active_contracts(read_contracts(spark, tables_dir)).agg(F.min("contract_id")).first()
    return row[0]


def _client(
    spark: SparkSession, tables_dir: str, contract_id: str, clean_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """The active contract with this id, if any, and the lines of its tenant.

    The tenant is read first (one row) and becomes a literal filter on the
    cost lines, so the scan reads only that tenant's lines (pushed to
    parquet) instead of joining all of them.
    """
    contracts = active_contracts(read_contracts(spark, tables_dir)).filter(F.col("contract_id") == contract_id)
    tenants = [r[0] for r in contracts.select("tenant_id").limit(1).collect()]
    lines = _lines(spark, tables_dir, clean_dir)
    # No such active contract: an empty report (a false filter, no row cap).
    return contracts, lines.filter(F.col("tenant_id") == tenants[0]) if tenants else lines.filter(F.lit(False))


def client_report_parts(
    spark: SparkSession,
    tables_dir: str,
    contract_id: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> ClientReport:
    """The report of one contract (exact id match), as four DataFrames."""
    contracts, lines = _client(spark, tables_dir, contract_id, clean_dir)
    lower, upper = lookback_window(as_of)
    monthly = monthly_consumption(contracts, lines)
    detail = forecast_detail(contracts, lines, as_of)
    stats = statistics_from_parts(contracts, ReportParts(consumed=consumed_totals(monthly), detail=detail), as_of)
    return ClientReport(
        statistics=stats,
        monthly_consumption=monthly,
        trailing_daily_usage=trailing_daily_usage(contracts, lines, lower, upper),
        forecast_detail=detail,
    )


def client_report(
    spark: SparkSession,
    tables_dir: str,
    contract_id: str | None = None,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one client's report; return its statistics row.

    The monthly consumption, daily usage and forecast detail of the contract
    are written beside the statistics (:func:`read_report` reads all four).
    Defaults to the lowest active id.
    """
    contract_id = contract_id if contract_id is not None else first_active_contract(spark, tables_dir)
    contracts, lines = _client(spark, tables_dir, contract_id or "", clean_dir)
    out_dir = out_dir or work_path(spark, "client-report")
    return write_report_tables(spark, contracts, lines, as_of, out_dir).contract_statistics
