"""Physical plans: no Python evaluation, no cartesian products, pushed filters."""

from __future__ import annotations

from creditlens.plans import report_jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_statistics_plan_shape(spark, sf001):
    plan = _plan(report_jobs.contract_statistics(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    # The lookback bounds reach the parquet scan of cost lines.
    assert "GreaterThanOrEqual(usage_ts,2025-04-01" in plan
    assert "LessThan(usage_ts,2025-06-01" in plan


def test_every_report_job_stays_on_the_jvm(spark, sf001):
    for name in (
        "monthly_consumption",
        "consumption_by_period",
        "uncovered_usage",
        "credit_exhaustion_date",
        "shared_tenant_contracts",
        "statistics_history",
        "alternative_forecast",
        "projected_exhaustion_date",
    ):
        plan = _plan(getattr(report_jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(report_jobs.monthly_consumption(spark, sf001))
    assert "service" not in plan and "ingested_at" not in plan
