"""Weekday forecast of the spend left in each contract.

The forecast of a contract at ``as_of`` multiplies, for each weekday, the
mean daily spend of that weekday over the trailing lookback by the number of
such weekdays from ``as_of`` through ``end_date``, and adds the products.

The lookback ignores contract dates, so weekday means are computed once per
*tenant* (at most seven rows each) and then attached to every contract of the
tenant. Weekday counts come from a closed form on each row, not from a join
with a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.operators.usage import tenant_daily


def tenant_weekday_means(lines: DataFrame, lower, upper) -> DataFrame:
    """Per tenant and weekday with history in ``[lower, upper)``: the mean.

    The mean is over days with a non-null total; zero and negative days
    count. The decimal sum is exact and divided once as a double.
    """
    daily = tenant_daily(lines, lower, upper).filter(F.col("amount").isNotNull())
    return daily.groupBy("tenant_id", cal.weekday_no("usage_date").alias("weekday_no")).agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("mean_amount"),
        F.count(F.lit(1)).alias("history_days"),
    )


def _attach(contracts: DataFrame, means: DataFrame) -> DataFrame:
    c = contracts.select("contract_id", F.col("tenant_id").alias("c_tenant"), "end_date")
    return means.join(c, means["tenant_id"] == c["c_tenant"]).drop("c_tenant")


def weekday_profile(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean daily spend per contract and weekday with lookback history."""
    lower, upper = cal.lookback_window(as_of)
    rows = _attach(contracts, tenant_weekday_means(lines, lower, upper))
    return rows.select(
        "contract_id",
        F.col("weekday_no").cast("int").alias("weekday_no"),
        cal.weekday_name("weekday_no").alias("weekday"),
        "mean_amount",
    )


def forecast_detail(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Profile rows with the weekdays remaining and their product."""
    lower, upper = cal.lookback_window(as_of)
    rows = _attach(contracts, tenant_weekday_means(lines, lower, upper))
    return detail_rows(rows, F.lit(as_of))


def detail_from_history(contracts: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast detail from the contracts' daily history (rows of ``trailing_daily_usage``)."""
    means = history.groupBy("contract_id", cal.weekday_no(F.to_date("time_usage_started")).alias("weekday_no")).agg(
        (F.sum("computed_amount").cast("double") / F.count(F.lit(1))).alias("mean_amount")
    )
    return detail_rows(means.join(contracts.select("contract_id", "end_date"), "contract_id"), F.lit(as_of))


def detail_rows(rows: DataFrame, as_of) -> DataFrame:
    """Forecast detail from rows holding ``weekday_no``, ``mean_amount``, ``end_date``."""
    day_count = cal.remaining_weekday_count(as_of, "end_date", "weekday_no")
    return rows.select(
        "contract_id",
        F.col("weekday_no").cast("int").alias("weekday_no"),
        cal.weekday_name("weekday_no").alias("weekday"),
        "mean_amount",
        day_count.alias("day_count"),
        (F.col("mean_amount") * day_count).alias("forecast_amount"),
    )


def weekday_forecast(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast per contract and weekday with history."""
    return forecast_detail(contracts, lines, as_of).select(
        "contract_id", "weekday_no", "weekday", "forecast_amount"
    )


def ordered_total(detail: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of ``forecast_amount`` per key, added in weekday order.

    Doubles are added Sunday first so the total does not depend on how rows
    were partitioned. At most seven values are collected per key.
    """
    return detail.groupBy(*keys).agg(
        F.aggregate(
            F.array_sort(F.collect_list(F.struct("weekday_no", "forecast_amount"))),
            F.lit(0.0),
            lambda acc, x: acc + x["forecast_amount"],
        ).alias("forecast")
    )


def lookback_coverage(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """How much history each contract's forecast rests on."""
    lower, upper = cal.lookback_window(as_of)
    means = tenant_weekday_means(lines, lower, upper)
    per_tenant = means.groupBy("tenant_id").agg(
        F.sum("history_days").cast("int").alias("history_days"),
        F.count(F.lit(1)).cast("int").alias("weekdays_with_history"),
    )
    c = contracts.select("contract_id", F.col("tenant_id").alias("c_tenant"))
    joined = c.join(per_tenant, c["c_tenant"] == per_tenant["tenant_id"], "left")
    return joined.select(
        "contract_id",
        F.lit((upper - lower).days).cast("int").alias("lookback_days"),
        F.coalesce(F.col("history_days"), F.lit(0)).alias("history_days"),
        (7 - F.coalesce(F.col("weekdays_with_history"), F.lit(0))).cast("int").alias(
            "weekdays_without_history"
        ),
    )


def window_methods(h: Column, windows: tuple[int, ...]) -> list[Column]:
    """``struct(method, forecast)`` of each window method over ``h`` days left.

    Expects columns ``sy<n>`` and ``sxy<n>``: the sums of the daily totals
    ``y`` and of ``x * y`` over the ``n`` days before the report date, with
    ``x = 0`` on the day before it and ``x = -(n-1)`` on the first day.
    """
    methods = []
    for n in windows:
        sy = F.coalesce(F.col(f"sy{n}"), F.lit(0.0))
        sxy = F.coalesce(F.col(f"sxy{n}"), F.lit(0.0))
        # Calendar window x = -(n-1) .. 0.
        sx = -n * (n - 1) / 2.0
        sxx = (n - 1) * n * (2 * n - 1) / 6.0
        slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
        intercept = (sy - slope * sx) / n
        trend = F.greatest(h * intercept + slope * h * (h + 1) / 2, F.lit(0.0))
        methods += [
            F.struct(F.lit(f"mean_{n}d").alias("method"), (sy / n * h).alias("forecast")),
            F.struct(F.lit(f"trend_{n}d").alias("method"), trend.alias("forecast")),
        ]
    return methods


def window_sums(daily: DataFrame, x: Column, windows: tuple[int, ...]) -> list[Column]:
    """Aggregates ``sy<n>`` and ``sxy<n>`` over rows with ``x > -n``, exact then double."""
    aggs = []
    for n in windows:
        # Exact decimal sums, turned into doubles once: independent of row order.
        y = F.when(x > -n, F.col("amount"))
        aggs += [
            F.sum(y).cast("double").alias(f"sy{n}"),
            F.sum(y * x.cast("decimal(10,0)")).cast("double").alias(f"sxy{n}"),
        ]
    return aggs


def alternative_forecast(
    contracts: DataFrame, lines: DataFrame, as_of: dt.date, windows: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Remaining-spend forecasts by methods other than weekday means.

    For each window of ``n`` calendar days before ``as_of`` (usage of the
    contract's tenant, days without usage counting as 0):

    - ``mean_<n>d``: mean daily spend times the days left;
    - ``trend_<n>d``: a least-squares line through the daily totals,
      summed over the days left (floored at 0).

    The regression needs only ``sum(y)`` and ``sum(x*y)`` over days with
    usage; the sums over ``x`` of the full calendar window have closed
    forms, so no zero-filled day grid is built. ``weekday_means`` repeats the
    standard forecast for comparison. Rows: ``contract_id, method,
    horizon_days, forecast``.
    """
    longest = max(windows)
    lower = as_of - dt.timedelta(days=longest)
    daily = tenant_daily(lines, lower, as_of).filter(F.col("amount").isNotNull())
    # x = 0 is the day before as_of, x = -(n-1) the first day of the window.
    x = F.datediff("usage_date", F.lit(as_of)) + 1
    sums = daily.groupBy("tenant_id").agg(*window_sums(daily, x, windows))
    c = contracts.select("contract_id", F.col("tenant_id").alias("c_tenant"), "end_date")
    joined = c.join(sums, c["c_tenant"] == sums["tenant_id"], "left")
    # Remaining days: as_of .. end_date, x = 1 .. h.
    h = F.greatest(F.datediff("end_date", F.lit(as_of)) + 1, F.lit(0)).cast("double")
    methods = window_methods(h, windows)
    alt = joined.select(
        "contract_id", h.cast("int").alias("horizon_days"), F.explode(F.array(*methods)).alias("m")
    ).select("contract_id", "m.method", "horizon_days", "m.forecast")
    base = ordered_total(forecast_detail(contracts, lines, as_of), ["contract_id"])
    weekday = (
        c.join(base, "contract_id", "left")
        .select(
            "contract_id",
            F.lit("weekday_means").alias("method"),
            F.greatest(F.datediff("end_date", F.lit(as_of)) + 1, F.lit(0)).cast("int").alias("horizon_days"),
            F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        )
    )
    return alt.unionByName(weekday)
