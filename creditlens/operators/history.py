"""Replays of the statistics and the forecast at past month starts.

Every report date is the first day of a month, and only usage before it
counts. That makes every quantity a function of whole months or of the
month-aligned lookback, so each contract is expanded to its report months
with a generator (``explode(sequence(...))``) and all joins are equi-joins on
``(contract_id, month)`` or ``(tenant_id, as_of)``; running totals are window
sums over one contract's months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions.labels import day_label, percent_label
from creditlens.operators.forecast import ordered_total, window_methods, window_sums
from creditlens.operators.usage import covered_days, is_distinct, mark_distinct, tenant_daily


def _month_step() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def _months(first: dt.date, last: dt.date) -> Column:
    return F.sequence(F.lit(first), F.lit(last), _month_step())


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def forecast_at_month_starts(
    contracts: DataFrame, daily: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Weekday forecast of each contract at every month start in range.

    The lookback of a month start ``M`` is the two months ``M-3`` and
    ``M-2``, so each tenant-day serves exactly two report dates: it is
    tagged with both and the weekday means are grouped per
    ``(tenant, as_of, weekday)``. Returns ``contract_id, as_of, forecast``
    for contracts with history (missing means 0).

    ``daily`` is tenant-day totals with non-null amounts (:func:`usage_days`).
    Dates are restricted only through the tags, so every replay branch reads
    the same tenant-day frame and Spark computes its shuffles once.
    """
    month = F.trunc("usage_date", "month")
    tagged = daily.select(
        "tenant_id",
        "usage_date",
        "amount",
        F.explode(F.array(F.add_months(month, 2), F.add_months(month, 3))).alias("as_of"),
    ).filter(F.col("as_of").between(F.lit(first), F.lit(last)))
    means = tagged.groupBy("tenant_id", "as_of", cal.weekday_no("usage_date").alias("weekday_no")).agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("mean_amount")
    )
    c = contracts.select("contract_id", tenant_key().alias("c_tenant"), "end_date")
    rows = means.join(c, means["tenant_id"] == c["c_tenant"])
    day_count = cal.remaining_weekday_count(F.col("as_of"), "end_date", "weekday_no")
    detail = rows.select(
        "contract_id", "as_of", "weekday_no", (F.col("mean_amount") * day_count).alias("forecast_amount")
    )
    return ordered_total(detail, ["contract_id", "as_of"])


def tenant_key() -> Column:
    """A digest of ``tenant_id`` for joins whose results hold no tenants.

    A tenant id has more than 70 characters. With many tenants a shuffle hardly
    compresses them, and they would be most of what the replays move.
    """
    return F.unhex(F.md5("tenant_id"))


def usage_days(lines: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Tenant-day totals with a non-null amount, before ``last`` if given.

    Their ``tenant_id`` is the :func:`tenant_key`. They are dealt by tenant, as every replay needs them: sums per tenant and
    joins with contracts follow without another shuffle. The filters are those
    that any such join implies. Stated here, they keep the days of all replays
    of a job one and the same frame, which Spark shuffles once.
    """
    day = F.to_date("usage_ts")
    known = lines.filter(F.col("tenant_id").isNotNull() & day.isNotNull() & F.trunc(day, "month").isNotNull())
    known = known.withColumn("tenant_id", tenant_key())
    days = tenant_daily(mark_distinct(known) if is_distinct(lines) else known, end=last)
    return days.filter(F.col("amount").isNotNull()).select("tenant_id", "usage_date", "amount").repartition("tenant_id")


def consumed_at_month_starts(
    contracts: DataFrame, daily: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Exact consumed amount of each contract from usage before each month start.

    ``base`` is everything before ``first``; later report dates add a running
    sum over the contract's months on a grid of the report months. ``daily``
    holds the tenant-days before ``last`` (:func:`usage_days`).
    """
    monthly = (
        covered_days(contracts.withColumn("tenant_id", tenant_key()), daily)
        .groupBy("contract_id", F.trunc("usage_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    base = (
        monthly.filter(F.col("month") < F.lit(first))
        .groupBy("contract_id")
        .agg(F.sum("amount").alias("base"))
    )
    grid = contracts.select("contract_id", F.explode(_months(first, last)).alias("as_of"))
    in_range = monthly.filter(F.col("month") >= F.lit(first)).select(
        "contract_id", F.add_months("month", 1).alias("as_of"), "amount"
    )
    w = Window.partitionBy("contract_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        grid.join(in_range, ["contract_id", "as_of"], "left")
        .join(base, "contract_id", "left")
        .withColumn("run", F.sum(F.coalesce("amount", F.lit(0))).over(w))
    )
    return running.select(
        "contract_id",
        "as_of",
        (F.coalesce(F.col("base"), F.lit(0)) + F.col("run")).alias("consumed_dec"),
    )


def statistics_history(contracts: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Contract statistics as of every month start from ``first`` to ``last``."""
    grid = contracts.select(
        "contract_id", "client", "credit", "start_date", "end_date", F.explode(_months(first, last)).alias("as_of")
    )
    daily = usage_days(lines, last)
    consumed = consumed_at_month_starts(contracts, daily, first, last)
    forecast = forecast_at_month_starts(contracts, daily, first, last)
    joined = grid.join(consumed, ["contract_id", "as_of"], "left").join(
        forecast, ["contract_id", "as_of"], "left"
    )
    elapsed = cal.days_elapsed("start_date", F.col("as_of"))
    total = cal.days_total("start_date", "end_date")
    credit = F.col("credit").cast("double")
    consumed_d = F.coalesce(F.col("consumed_dec").cast("double"), F.lit(0.0))
    balance = credit - consumed_d
    fc = F.coalesce(F.col("forecast"), F.lit(0.0))
    surplus = balance - fc
    pct = F.when(credit != 0, surplus / credit * 100)
    return joined.select(
        "contract_id",
        "as_of",
        "client",
        credit.alias("credit"),
        consumed_d.alias("consumed"),
        balance.alias("balance"),
        day_label(elapsed, total).alias("day_label"),
        (total - elapsed).cast("int").alias("days_remaining"),
        fc.alias("forecast"),
        surplus.alias("surplus"),
        percent_label(pct).alias("surplus_pct_label"),
    )


def forecast_backtest(
    contracts: DataFrame, lines: DataFrame, first: dt.date, last: dt.date, data_end: dt.date
) -> DataFrame:
    """Forecast at each month start against the spend that followed.

    Only contracts that ended before ``data_end`` (the last usage date) are
    measured, for report dates up to their end date. ``actual`` is the
    tenant's spend from ``as_of`` through ``end_date``: a suffix sum over the
    contract's months, the last month cut at ``end_date``.
    """
    ended = contracts.filter(F.col("end_date") < F.lit(data_end))
    daily = usage_days(lines)
    c = ended.select("contract_id", tenant_key().alias("c_tenant"), "end_date")
    # Months before the first report date find no grid row below, so no
    # literal date filter is needed (it would split the shared scan).
    spent = (
        daily.join(
            c,
            (daily["tenant_id"] == c["c_tenant"]) & (daily["usage_date"] <= c["end_date"]),
        )
        .groupBy("contract_id", F.trunc("usage_date", "month").alias("as_of"))
        .agg(F.sum("amount").alias("amount"))
    )
    grid = ended.filter(F.col("end_date") >= F.lit(first)).select(
        "contract_id",
        "end_date",
        F.explode(F.sequence(F.lit(first), F.trunc("end_date", "month"), _month_step())).alias("as_of"),
    )
    w = Window.partitionBy("contract_id").orderBy("as_of").rowsBetween(0, Window.unboundedFollowing)
    actual = (
        grid.join(spent, ["contract_id", "as_of"], "left")
        .withColumn("actual", F.sum(F.coalesce("amount", F.lit(0))).over(w).cast("double"))
        .filter(F.col("as_of") <= F.lit(last))
    )
    forecast = forecast_at_month_starts(ended, daily, first, last)
    joined = actual.join(forecast, ["contract_id", "as_of"], "left")
    fc = F.coalesce(F.col("forecast"), F.lit(0.0))
    return joined.select(
        "contract_id",
        "as_of",
        fc.alias("forecast"),
        "actual",
        (F.col("actual") - fc).alias("error"),
    )


def forecast_accuracy(backtest: DataFrame) -> DataFrame:
    """Error summary of the weekday forecast per contract over the backtest.

    ``mean_abs_error`` is the mean of ``|actual - forecast|`` over the
    report months; ``mean_rel_error`` divides each error by the actual spend
    (months with zero actual spend are left out of it); ``bias`` is the mean
    signed error (positive: the forecast was too low). Errors are added in
    month order, so the doubles do not depend on partitioning; the list per
    contract holds one entry per report month.
    """
    err = F.col("actual") - F.col("forecast")
    rel = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))
    per_contract = backtest.groupBy("contract_id").agg(
        F.array_sort(
            F.collect_list(F.struct("as_of", F.abs(err).alias("abs_err"), rel.alias("rel_err"), err.alias("err")))
        ).alias("m")
    )

    def ordered_mean(field: str) -> Column:
        values = F.filter(F.transform("m", lambda x: x[field]), lambda v: v.isNotNull())
        total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
        return F.when(F.size(values) > 0, total / F.size(values))

    return per_contract.select(
        "contract_id",
        F.size("m").cast("int").alias("months"),
        ordered_mean("abs_err").alias("mean_abs_error"),
        ordered_mean("rel_err").alias("mean_rel_error"),
        ordered_mean("err").alias("bias"),
    )


def forecast_method_backtest(
    contracts: DataFrame,
    lines: DataFrame,
    first: dt.date,
    last: dt.date,
    data_end: dt.date,
    windows: tuple[int, ...] = (30, 90),
) -> DataFrame:
    """Every forecast method at every month start against the spend that followed.

    Same contracts, report dates and ``actual`` as :func:`forecast_backtest`;
    besides ``weekday_means`` it forecasts with the trailing-mean and trend
    methods of ``alternative_forecast`` from the ``n`` days before each
    report date. A tenant-day lies in the windows of at most four month
    starts, so it is tagged with those and summed per ``(tenant, as_of)``.
    """
    longest = max(windows)
    base = forecast_backtest(contracts, lines, first, last, data_end)
    daily = usage_days(lines)
    month = F.trunc("usage_date", "month")
    starts = F.array(*[F.add_months(month, k) for k in range(1, longest // 28 + 2)])
    tagged = daily.select(
        "tenant_id", "usage_date", "amount", F.explode(starts).alias("as_of")
    ).filter(
        (F.datediff("as_of", "usage_date") <= longest) & F.col("as_of").between(F.lit(first), F.lit(last))
    )
    x = F.datediff("usage_date", "as_of") + 1
    sums = tagged.groupBy("tenant_id", "as_of").agg(*window_sums(tagged, x, windows))
    ended = contracts.filter(F.col("end_date") < F.lit(data_end)).select(
        "contract_id", tenant_key().alias("c_tenant"), "end_date"
    )
    grid = base.select("contract_id", "as_of", "actual").join(ended, "contract_id")
    joined = grid.join(
        sums, (grid["c_tenant"] == sums["tenant_id"]) & (grid["as_of"] == sums["as_of"]), "left"
    ).drop(sums["as_of"])
    h = F.greatest(F.datediff("end_date", "as_of") + 1, F.lit(0)).cast("double")
    alt = joined.select(
        "contract_id", "as_of", "actual", F.explode(F.array(*window_methods(h, windows))).alias("m")
    ).select("contract_id", "as_of", F.col("m.method").alias("method"), F.col("m.forecast").alias("forecast"), "actual")
    weekday = base.select("contract_id", "as_of", F.lit("weekday_means").alias("method"), "forecast", "actual")
    both = alt.unionByName(weekday)
    return both.withColumn("error", F.col("actual") - F.col("forecast"))
