"""Credit statistics of each contract, and the stacked portfolio tables.

``contract_statistics`` is the headline result: for every active contract,
the credit, what was consumed over its covered days, the balance, progress,
the weekday forecast to the end of the term and the expected surplus (or
overrun, when negative) with its percentage label.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions.labels import day_label, percent_label
from creditlens.operators.forecast import forecast_detail, ordered_total
from creditlens.operators.usage import covered_days, monthly_consumption, tenant_daily


def consumed_totals(monthly: DataFrame) -> DataFrame:
    """Exact decimal total of each contract's monthly rows."""
    return monthly.groupBy("contract_id").agg(F.sum("computed_amount").alias("consumed_dec"))


def consumed_by_contract(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact decimal spend of each contract over its covered days.

    Summed straight from the covered tenant-days, one aggregation instead of
    a monthly one followed by a total; equal to the sum of the monthly rows.
    """
    daily = tenant_daily(lines).filter(F.col("amount").isNotNull())
    return covered_days(contracts, daily).groupBy("contract_id").agg(
        F.sum("amount").alias("consumed_dec")
    )


def balance_frame(contracts: DataFrame, consumed: DataFrame) -> DataFrame:
    """``contract_id, credit, consumed, balance`` as doubles; 0 consumed if none.

    ``consumed`` holds ``contract_id, consumed_dec``.
    """
    joined = contracts.select("contract_id", "credit").join(consumed, "contract_id", "left")
    credit = F.col("credit").cast("double")
    spent = F.coalesce(F.col("consumed_dec").cast("double"), F.lit(0.0))
    return joined.select(
        "contract_id",
        credit.alias("credit"),
        spent.alias("consumed"),
        (credit - spent).alias("balance"),
    )


def credit_balance(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Consumed and remaining credit of each contract; negative is overspent."""
    return balance_frame(contracts, consumed_by_contract(contracts, lines))


@dataclass
class ReportParts:
    """What a statistics row is computed from: consumed totals and forecast detail.

    ``consumed`` holds ``contract_id, consumed_dec``; build it from written
    monthly rows with :func:`consumed_totals` or from lines with
    :func:`consumed_by_contract`.
    """

    consumed: DataFrame
    detail: DataFrame


def report_parts(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> ReportParts:
    return ReportParts(
        consumed=consumed_by_contract(contracts, lines),
        detail=forecast_detail(contracts, lines, as_of),
    )


def surplus_frame(contracts: DataFrame, parts: ReportParts) -> DataFrame:
    """Balance, forecast total, surplus and its percentage per contract."""
    bal = balance_frame(contracts, parts.consumed)
    totals = ordered_total(parts.detail, ["contract_id"])
    joined = bal.join(totals, "contract_id", "left")
    forecast = F.coalesce(F.col("forecast"), F.lit(0.0))
    surplus = F.col("balance") - forecast
    return joined.select(
        "contract_id",
        "credit",
        "consumed",
        "balance",
        forecast.alias("forecast"),
        surplus.alias("surplus"),
        F.when(F.col("credit") != 0, surplus / F.col("credit") * 100).alias("surplus_pct"),
    )


def projected_surplus(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast to the end of the term and the credit expected to remain."""
    frame = surplus_frame(contracts, report_parts(contracts, lines, as_of))
    return frame.select("contract_id", "credit", "balance", "forecast", "surplus", "surplus_pct")


STATISTICS_COLUMNS = [
    "contract_id",
    "client",
    "credit",
    "consumed",
    "balance",
    "day_label",
    "days_remaining",
    "forecast",
    "surplus",
    "surplus_pct_label",
]


def statistics_from_parts(contracts: DataFrame, parts: ReportParts, as_of) -> DataFrame:
    """The statistics rows, given the detail tables already planned."""
    day = as_of if not isinstance(as_of, dt.date) else F.lit(as_of)
    elapsed = cal.days_elapsed("start_date", day)
    total = cal.days_total("start_date", "end_date")
    progress = contracts.select(
        "contract_id",
        "client",
        day_label(elapsed, total).alias("day_label"),
        (total - elapsed).cast("int").alias("days_remaining"),
    )
    frame = surplus_frame(contracts, parts)
    return progress.join(frame, "contract_id").select(
        *[c for c in STATISTICS_COLUMNS if c != "surplus_pct_label"],
        percent_label(F.col("surplus_pct")).alias("surplus_pct_label"),
    )


def contract_statistics(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The nine-column summary per contract at ``as_of``."""
    return statistics_from_parts(contracts, report_parts(contracts, lines, as_of), as_of)


def overrun_contracts(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts whose expected surplus is below zero, with the shortfall."""
    frame = surplus_frame(contracts, report_parts(contracts, lines, as_of))
    names = contracts.select("contract_id", "client")
    return (
        frame.filter(F.col("surplus") < 0)
        .join(names, "contract_id")
        .select("contract_id", "client", "credit", "surplus", (-F.col("surplus")).alias("overrun"))
    )


def _first_exhaustion_offset(balance: Column, in_week: Column, horizon: Column) -> Column:
    """Smallest day offset ``t < horizon`` whose running forecast reaches ``balance``.

    ``in_week`` holds the running forecast of the first seven days; its last
    element is the weekly total ``S``. The running forecast through offset
    ``7q + r`` is ``q * S + in_week[r]``, so for each ``r`` the first such
    ``q`` is a ceiling division (none when ``S`` cannot close the gap); a
    rounding error in the division is corrected by testing the neighbouring
    week. The result is the least of the seven candidates inside the
    horizon, or null.
    """
    week_total = F.element_at(in_week, 7)
    weeks_left = F.floor(horizon / 7) + 1

    def candidate(r: Column) -> Column:
        reached = F.element_at(in_week, r + 1)
        need = balance - reached
        ratio = F.when(week_total > 0, need / week_total)
        q0 = F.when(ratio <= weeks_left, F.ceil(ratio))
        q = (
            F.when(need <= 0, F.lit(0).cast("bigint"))
            .when((q0 >= 1) & ((q0 - 1) * week_total + reached >= balance), q0 - 1)
            .when(q0 * week_total + reached < balance, q0 + 1)
            .otherwise(q0)
        )
        return F.when(q * 7 + r < horizon, q * 7 + r)

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(6)), candidate))


def projected_exhaustion(contracts: DataFrame, parts: ReportParts, as_of: dt.date) -> DataFrame:
    """The day the weekday forecast is expected to use up each contract's credit.

    From ``as_of`` through ``end_date`` each day is forecast to spend the mean
    of its weekday (nothing for a weekday without history), the same days
    and means the statistics' forecast adds up. ``runs_out`` contracts reach
    their balance on ``exhaustion_date``, ``days_early`` days before the end;
    ``lasts`` contracts keep credit to the end; ``exhausted`` ones have none
    left at ``as_of``. Works on seven means per contract, not on a calendar
    of remaining days.
    """
    bal = balance_frame(contracts, parts.consumed)
    means = parts.detail.groupBy("contract_id").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday_no", "mean_amount"))).alias("means")
    )
    first_weekday = as_of.isoweekday() % 7 + 1
    day_means = [
        F.coalesce(F.element_at(F.col("means"), F.lit((first_weekday - 1 + i) % 7 + 1)), F.lit(0.0))
        for i in range(7)
    ]
    in_week, running = [], None
    for m in day_means:
        running = m if running is None else running + m
        in_week.append(running)
    staged = (
        contracts.select("contract_id", "client", "end_date")
        .join(bal.select("contract_id", "balance"), "contract_id")
        .join(means, "contract_id", "left")
        .select(
            "contract_id",
            "client",
            "end_date",
            "balance",
            F.array(*in_week).alias("in_week"),
            F.greatest(F.datediff("end_date", F.lit(as_of)) + 1, F.lit(0)).alias("horizon"),
        )
    )
    balance = F.col("balance")
    with_offset = staged.withColumn(
        "offset", _first_exhaustion_offset(balance, F.col("in_week"), F.col("horizon"))
    )
    runs_out = (balance > 0) & F.col("offset").isNotNull()
    exhaustion = F.when(runs_out, F.date_add(F.lit(as_of), F.col("offset").cast("int")))
    status = (
        F.when(balance.isNull(), F.lit(None).cast("string"))
        .when(balance <= 0, "exhausted")
        .when(runs_out, "runs_out")
        .otherwise("lasts")
    )
    rows = with_offset.select(
        "contract_id", "client", "end_date", "balance", status.alias("status"), exhaustion.alias("exhaustion_date")
    )
    return rows.select(
        "contract_id",
        "client",
        "end_date",
        "balance",
        "status",
        "exhaustion_date",
        F.datediff("end_date", "exhaustion_date").alias("days_early"),
    )


def portfolio_consumption(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every contract's monthly rows, tagged with its client name."""
    monthly = monthly_consumption(contracts, lines)
    return monthly.join(contracts.select("contract_id", "client"), "contract_id").select(
        "contract_id", "client", "time_usage_started", "time_usage_ended", "computed_amount"
    )


def portfolio_forecast(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Every contract's forecast detail, tagged with its client name."""
    detail = forecast_detail(contracts, lines, as_of)
    return detail.join(contracts.select("contract_id", "client"), "contract_id").select(
        "contract_id",
        "client",
        "weekday_no",
        "weekday",
        "mean_amount",
        "day_count",
        "forecast_amount",
    )
