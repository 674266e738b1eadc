"""Each job against its DuckDB SQL on the sample tables."""

from __future__ import annotations

import os

import pytest

import oracle
from creditlens.plans import merge_jobs, report_jobs, report_writer, source_jobs, statement_jobs
from creditlens.plans.reference import reference_sql

JOBS = {
    "active_contracts": (report_jobs.active_contracts, "active_contracts"),
    "contract_periods": (report_jobs.contract_periods, "contract_periods"),
    "contract_progress": (report_jobs.contract_progress, "contract_progress"),
    "remaining_weekdays": (report_jobs.remaining_weekdays, "remaining_weekdays"),
    "contract_checks": (report_jobs.contract_checks, "contract_checks"),
    "shared_tenant_contracts": (report_jobs.shared_tenant_contracts, "shared_tenant_contracts"),
    "consumption_by_period": (report_jobs.consumption_by_period, "consumption_by_period"),
    "lookback_coverage": (report_jobs.lookback_coverage, "lookback_coverage"),
    "credit_balance": (report_jobs.credit_balance, "credit_balance"),
    "projected_surplus": (report_jobs.projected_surplus, "projected_surplus"),
    "weekday_forecast": (report_jobs.weekday_forecast, "weekday_forecast"),
    "forecast_detail": (report_jobs.forecast_detail, "forecast_detail"),
    "contract_statistics": (report_jobs.contract_statistics, "contract_statistics"),
    "portfolio_consumption": (report_jobs.portfolio_consumption, "portfolio_consumption"),
    "portfolio_forecast": (report_jobs.portfolio_forecast, "portfolio_forecast"),
    "overrun_contracts": (report_jobs.overrun_contracts, "overrun_contracts"),
    "projected_exhaustion_date": (report_jobs.projected_exhaustion_date, "projected_exhaustion_date"),
    "credit_exhaustion_date": (report_jobs.credit_exhaustion_date, "credit_exhaustion_date"),
    "usage_summary_hourly": (report_jobs.usage_summary_hourly, "usage_summary_hourly"),
    "usage_summary_daily": (report_jobs.usage_summary_daily, "usage_summary_daily"),
    "usage_summary_monthly": (report_jobs.usage_summary_monthly, "usage_summary_monthly"),
    "monthly_consumption": (report_jobs.monthly_consumption, "monthly_consumption"),
    "trailing_daily_usage": (report_jobs.trailing_daily_usage, "trailing_daily_usage"),
    "weekday_profile": (report_jobs.weekday_profile, "weekday_profile"),
    "uncovered_usage": (report_jobs.uncovered_usage, "uncovered_usage"),
    "late_usage_restatement": (report_jobs.late_usage_restatement, "late_usage_restatement"),
    "contract_service_mix": (report_jobs.contract_service_mix, "contract_service_mix"),
    "statistics_history": (report_jobs.statistics_history, "statistics_history"),
    "forecast_backtest": (report_jobs.forecast_backtest, "forecast_backtest"),
    "forecast_accuracy": (report_jobs.forecast_accuracy, "forecast_accuracy"),
    "spend_spikes": (report_jobs.spend_spikes, "spend_spikes"),
    "usage_fetch_plan": (report_jobs.usage_fetch_plan, "usage_fetch_plan"),
    "silent_feeds": (report_jobs.silent_feeds, "silent_feeds"),
    "monthly_statements": (statement_jobs.monthly_statements, "monthly_statements"),
    "response_credit_report": (report_writer.response_credit_report, "response_credit_report"),
    "contract_scan": (source_jobs.contract_scan, "contract_scan"),
    "quarantine_report": (source_jobs.quarantine_report, "quarantine_report"),
    "contract_versions": (source_jobs.contract_versions, "contract_versions"),
    "contract_register_upsert": (merge_jobs.contract_register_upsert, "contract_register_upsert"),
    "credit_report": (report_writer.credit_report, "credit_report"),
    "usage_items": (source_jobs.usage_items, "usage_items"),
    "response_usage_dedup": (source_jobs.response_usage_dedup, "response_usage_dedup"),
    "response_reconciliation": (source_jobs.response_reconciliation, "response_reconciliation"),
    "client_report": (report_writer.client_report, "client_report"),
    "write_report": (report_writer.write_report, "contract_statistics"),
    "cost_line_ingest": (merge_jobs.cost_line_ingest, "distinct_cost_lines"),
    "daily_usage_upsert": (merge_jobs.daily_usage_upsert, "usage_summary_daily"),
    "monthly_consumption_upsert": (merge_jobs.monthly_consumption_upsert, "monthly_consumption"),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, oracle.duck(path)


def test_usage_summaries_agree_on_a_cut_range(spark, sf001):
    """A range cutting buckets: every granularity sums the same lines."""
    import datetime as dt

    start, end = dt.datetime(2024, 3, 10, 7, 30), dt.datetime(2024, 8, 20, 13, 0)
    totals = []
    for job in (report_jobs.usage_summary_hourly, report_jobs.usage_summary_daily, report_jobs.usage_summary_monthly):
        df = job(spark, sf001, start=start, end=end)
        totals.append(df.groupBy().sum("computed_amount").first()[0])
    assert totals[0] == totals[1] == totals[2]
    con = oracle.duck(sf001)
    got = oracle.rows_of_spark(report_jobs.usage_summary_daily(spark, sf001, start=start, end=end))
    want = oracle.rows_of_sql(con, reference_sql("usage_summary_daily", start=start, end=end))
    assert not oracle.diff(got, want)
