"""Jobs over the contract register and the raw cost lines.

Each function reads ``credit_contracts`` and ``cost_lines`` from
``tables_dir`` and answers one question for every active contract at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.calendar import lookback_window
from creditlens.operators import contracts as ops_contracts
from creditlens.operators import drawdown as ops_drawdown
from creditlens.operators import feeds as ops_feeds
from creditlens.operators import fetching as ops_fetching
from creditlens.operators import forecast as ops_forecast
from creditlens.operators import history as ops_history
from creditlens.operators import report as ops_report
from creditlens.operators import risk as ops_risk
from creditlens.operators import spikes as ops_spikes
from creditlens.operators import usage as ops_usage
from creditlens.plans import defaults
from creditlens.sources.tables import read_clean_cost_lines, read_contracts, read_cost_lines, read_responses


def _lines(spark: SparkSession, tables_dir: str, clean_dir: str | None) -> DataFrame:
    """Cost lines: the clean table when ``clean_dir`` is given, else the raw table."""
    if clean_dir:
        return read_clean_cost_lines(spark, clean_dir)
    return read_cost_lines(spark, tables_dir)


def _active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_contracts.active_contracts(read_contracts(spark, tables_dir))


def active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _active(spark, tables_dir)


def contract_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_contracts.contract_periods(read_contracts(spark, tables_dir))


def contract_progress(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
) -> DataFrame:
    return ops_contracts.contract_progress(_active(spark, tables_dir), as_of)


def remaining_weekdays(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
) -> DataFrame:
    return ops_contracts.remaining_weekdays(_active(spark, tables_dir), as_of)


def contract_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_contracts.contract_checks(read_contracts(spark, tables_dir))


def shared_tenant_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_contracts.shared_tenant_contracts(_active(spark, tables_dir))


def usage_summary_hourly(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.usage_summary(_lines(spark, tables_dir, clean_dir), start, end, "HOURLY")


def usage_summary_daily(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.usage_summary(_lines(spark, tables_dir, clean_dir), start, end, "DAILY")


def usage_summary_monthly(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.usage_summary(_lines(spark, tables_dir, clean_dir), start, end, "MONTHLY")


def monthly_consumption(
    spark: SparkSession,
    tables_dir: str,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.monthly_consumption(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def trailing_daily_usage(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    lower, upper = lookback_window(as_of)
    return ops_usage.trailing_daily_usage(
        _active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), lower, upper
    )


def consumption_by_period(
    spark: SparkSession,
    tables_dir: str,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.consumption_by_period(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def uncovered_usage(
    spark: SparkSession,
    tables_dir: str,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.uncovered_usage(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def credit_exhaustion_date(
    spark: SparkSession,
    tables_dir: str,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.credit_exhaustion_date(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def late_usage_restatement(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = defaults.RESTATEMENT_CUTOFF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_usage.late_usage_restatement(
        _active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), cutoff
    )


def weekday_profile(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_forecast.weekday_profile(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def weekday_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_forecast.weekday_forecast(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def forecast_detail(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_forecast.forecast_detail(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def lookback_coverage(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_forecast.lookback_coverage(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def credit_balance(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    return ops_report.credit_balance(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def projected_surplus(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_report.projected_surplus(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def contract_statistics(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_report.contract_statistics(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def overrun_contracts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_report.overrun_contracts(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def projected_exhaustion_date(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    contracts = _active(spark, tables_dir)
    # Later usage is what the forecast stands for; counting it as well would use the credit twice.
    before = ops_usage.in_range(_lines(spark, tables_dir, clean_dir), end=as_of)
    parts = ops_report.report_parts(contracts, before, as_of)
    return ops_report.projected_exhaustion(contracts, parts, as_of)


def portfolio_consumption(
    spark: SparkSession,
    tables_dir: str,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_report.portfolio_consumption(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def portfolio_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_report.portfolio_forecast(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def statistics_history(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.HISTORY_FIRST,
    last: dt.date = defaults.HISTORY_LAST,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_history.statistics_history(
        _active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), first, last
    )


def forecast_backtest(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.HISTORY_FIRST,
    last: dt.date = defaults.HISTORY_LAST,
    clean_dir: str | None = None,
) -> DataFrame:
    lines = _lines(spark, tables_dir, clean_dir)
    # One scalar: the last UTC usage date; only contracts ended before it are measured.
    data_end = lines.agg(F.max(F.to_date("usage_ts"))).first()[0]
    return ops_history.forecast_backtest(_active(spark, tables_dir), lines, first, last, data_end)


def alternative_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_forecast.alternative_forecast(
        _active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of
    )


def contract_service_mix(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    return ops_usage.contract_service_mix(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def forecast_accuracy(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.HISTORY_FIRST,
    last: dt.date = defaults.HISTORY_LAST,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_history.forecast_accuracy(forecast_backtest(spark, tables_dir, first, last, clean_dir))


def forecast_method_backtest(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.HISTORY_FIRST,
    last: dt.date = defaults.HISTORY_LAST,
    clean_dir: str | None = None,
) -> DataFrame:
    lines = _lines(spark, tables_dir, clean_dir)
    data_end = lines.agg(F.max(F.to_date("usage_ts"))).first()[0]
    return ops_history.forecast_method_backtest(_active(spark, tables_dir), lines, first, last, data_end)


def credit_drawdown(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    return ops_drawdown.credit_drawdown(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir))


def overrun_probability(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_risk.overrun_probability(_active(spark, tables_dir), _lines(spark, tables_dir, clean_dir), as_of)


def usage_fetch_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return ops_fetching.usage_fetch_plan(_active(spark, tables_dir), read_responses(spark, tables_dir), as_of)


def spend_spikes(
    spark: SparkSession,
    tables_dir: str,
    factor: float = defaults.SPIKE_FACTOR,
    clean_dir: str | None = None,
) -> DataFrame:
    return ops_spikes.spend_spikes(_lines(spark, tables_dir, clean_dir), factor)


def silent_feeds(
    spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF, history_days: int = defaults.FEED_HISTORY_DAYS
) -> DataFrame:
    return ops_feeds.silent_feeds(_active(spark, tables_dir), read_cost_lines(spark, tables_dir), as_of, history_days)
