"""Column expressions shared by the operators."""

from creditlens.functions.calendar import (
    WEEKDAY_NAMES,
    covered_end,
    days_elapsed,
    days_total,
    lookback_window,
    month_start_ts,
    period_end_for,
    period_starts,
    remaining_weekday_count,
    weekday_name,
    weekday_no,
)
from creditlens.functions.labels import day_label, percent_label

__all__ = [
    "WEEKDAY_NAMES",
    "covered_end",
    "day_label",
    "days_elapsed",
    "days_total",
    "lookback_window",
    "month_start_ts",
    "percent_label",
    "period_end_for",
    "period_starts",
    "remaining_weekday_count",
    "weekday_name",
    "weekday_no",
]
