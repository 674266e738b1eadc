"""Jobs over the clean table give the same rows as over the raw lines."""

from __future__ import annotations

import oracle
from creditlens.plans import merge_jobs, report_jobs

JOBS = [
    "contract_statistics",
    "monthly_consumption",
    "usage_summary_hourly",
    "trailing_daily_usage",
    "statistics_history",
    "late_usage_restatement",
    "uncovered_usage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return text.count("Exchange (")


def test_clean_table_path(spark, sf001, tmp_path):
    clean = str(tmp_path / "clean")
    ingested = merge_jobs.cost_line_ingest(spark, sf001, out_dir=clean)
    assert ingested.count() == ingested.select("line_id").distinct().count()
    for name in JOBS:
        raw = getattr(report_jobs, name)(spark, sf001)
        fast = getattr(report_jobs, name)(spark, sf001, clean_dir=clean)
        assert not oracle.diff(oracle.rows_of_spark(fast), oracle.rows_of_spark(raw)), name
        # Copies are dropped in the shuffle that sums the lines; the clean table has none to drop.
        assert _exchanges(fast) == _exchanges(raw), name
        assert "line_id" in _plan(raw) and "line_id" not in _plan(fast), name


def test_writers_and_reconciliation_accept_the_clean_table(spark, sf001, tmp_path):
    from creditlens.plans import report_writer, source_jobs

    clean = str(tmp_path / "clean")
    merge_jobs.cost_line_ingest(spark, sf001, out_dir=clean)
    raw = oracle.rows_of_spark(report_writer.write_report(spark, sf001, out_dir=str(tmp_path / "r1")))
    fast = oracle.rows_of_spark(report_writer.write_report(spark, sf001, out_dir=str(tmp_path / "r2"), clean_dir=clean))
    assert not oracle.diff(raw, fast)
    a = oracle.rows_of_spark(source_jobs.response_reconciliation(spark, sf001))
    b = oracle.rows_of_spark(source_jobs.response_reconciliation(spark, sf001, clean_dir=clean))
    assert not oracle.diff(a, b)
