"""Calendar rules of a credit contract, as Spark column expressions.

All rules are closed forms over dates, so they run inside whole-stage codegen
and never need a per-contract loop.

Request periods. A term is split into consecutive periods. A period starting
on day ``s`` ends on the earlier of the last day of ``end_date``'s month and
the latest month end at most 366 days after ``s``; the next period starts the
day after, and periods are made only while their start is before
``end_date``. The latest month end at most 366 days after ``s`` is
``trunc(s + 367, month) - 1``, so every period after the first starts on the
1st and the starts are twelve months apart.

Covered days of a contract run from ``start_date`` through the end of its
last period. A term with ``end_date <= start_date`` has no period and covers
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, Sunday first; weekday_no 1..7 indexes this list.
WEEKDAY_NAMES = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_no(day: Column | str) -> Column:
    """Weekday number 1..7, Sunday = 1 (Spark's ``dayofweek``)."""
    return F.dayofweek(_col(day))


def weekday_name(number: Column | str) -> Column:
    """Portuguese name of a weekday number 1..7."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(number))


def period_end_for(period_start: Column | str, end_date: Column | str) -> Column:
    """Last day of the period that starts on ``period_start``."""
    s, e = _col(period_start), _col(end_date)
    return F.least(F.last_day(e), F.date_sub(F.trunc(F.date_add(s, 367), "month"), 1))


def period_starts(start_date: Column | str, end_date: Column | str) -> Column:
    """Array of the start dates of every request period, oldest first.

    Empty when ``end_date <= start_date``. The array length is bounded by the
    term length in years, never by the data.
    """
    s, e = _col(start_date), _col(end_date)
    second = F.trunc(F.date_add(s, 367), "month")
    # One start too many at most; the filter below drops starts >= end_date.
    extra = (F.floor(F.months_between(e, second) / 12) + 1).cast("int")
    later = F.when(
        second < e,
        F.transform(F.sequence(F.lit(0), extra), lambda i: F.add_months(second, i * 12)),
    ).otherwise(F.array().cast("array<date>"))
    starts = F.concat(F.array(s), later)
    return F.when(s < e, F.filter(starts, lambda x: x < e)).otherwise(
        F.array().cast("array<date>")
    )


def covered_end(start_date: Column | str, end_date: Column | str) -> Column:
    """Last covered day of a contract (end of its last period); null if none."""
    s, e = _col(start_date), _col(end_date)
    last_start = F.element_at(period_starts(s, e), -1)
    return F.when(s < e, period_end_for(last_start, e))


def days_elapsed(start_date: Column | str, as_of: Column) -> Column:
    """Days from ``start_date`` to ``as_of`` minus one; -1 on the first day."""
    return (F.datediff(as_of, _col(start_date)) - 1).cast("int")


def days_total(start_date: Column | str, end_date: Column | str) -> Column:
    """Days from ``start_date`` to ``end_date``."""
    return F.datediff(_col(end_date), _col(start_date)).cast("int")


def remaining_weekday_count(
    as_of: Column, end_date: Column | str, number: Column | str
) -> Column:
    """How many dates ``as_of <= d <= end_date`` fall on weekday ``number``.

    With ``n`` days in the horizon, every weekday occurs ``n div 7`` times,
    and the first ``n mod 7`` weekdays starting at ``as_of``'s once more.
    """
    n = F.greatest(F.datediff(_col(end_date), as_of) + 1, F.lit(0))
    offset = F.pmod(_col(number) - F.dayofweek(as_of), F.lit(7))
    extra = F.when(offset < F.pmod(n, F.lit(7)), 1).otherwise(0)
    return (F.floor(n / 7) + extra).cast("bigint")


def month_start_ts(day: Column | str) -> Column:
    """Midnight UTC of the first day of ``day``'s month, as a timestamp."""
    return F.trunc(_col(day), "month").cast("timestamp")


def lookback_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The forecast history ``[lower, upper)`` for a report date.

    ``upper`` is the first day of the month of the day before ``as_of``, and
    the window is the two full calendar months before it. On the 1st of a
    month the month just finished is therefore skipped.
    """
    upper = (as_of - dt.timedelta(days=1)).replace(day=1)
    months = upper.year * 12 + upper.month - 1 - 2
    lower = dt.date(months // 12, months % 12 + 1, 1)
    return lower, upper


def months_between(first: Column | str, last: Column | str) -> Column:
    """The first day of every month from that of one day to that of another."""
    return F.sequence(F.trunc(_col(first), "month"), F.trunc(_col(last), "month"), F.expr("INTERVAL 1 MONTH"))
