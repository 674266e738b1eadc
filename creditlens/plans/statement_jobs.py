"""Issuing monthly statements.

Each run adds a folder ``<out>/run=<run id>`` with the statements that no
earlier run has issued. Issued rows are never written again, whatever has
changed in the register or the cost lines since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import statements
from creditlens.operators.contracts import active_contracts
from creditlens.plans import defaults, storage
from creditlens.session import work_path
from creditlens.sources.tables import read_clean_cost_lines, read_contracts, read_cost_lines


def read_statements(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All issued statements below ``out_dir``, or None."""
    runs = storage.committed_runs(spark, out_dir)
    return spark.read.parquet(*runs) if runs else None


def monthly_statements(
    spark: SparkSession,
    tables_dir: str,
    last_month: dt.date = defaults.STATEMENT_MONTH,
    out_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Issue the statements still missing through ``last_month``; return all through that month."""
    out_dir = (out_dir or work_path(spark, "statements")).rstrip("/")
    lines = read_clean_cost_lines(spark, clean_dir) if clean_dir else read_cost_lines(spark, tables_dir)
    rows = statements.monthly_statements(active_contracts(read_contracts(spark, tables_dir)), lines, last_month)
    issued = read_statements(spark, out_dir)
    if issued is not None:
        rows = rows.join(issued.select("contract_id", "month"), ["contract_id", "month"], "left_anti")
    run = f"{out_dir}/run={storage.new_run_id()}"
    rows.write.parquet(run)
    storage.commit(spark, run)
    return read_statements(spark, out_dir).filter(F.col("month") <= F.lit(last_month))
