"""What to ask the usage service for next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.sources.responses import is_json


def _midnight_after(day: str) -> Column:
    return F.date_add(day, 1).cast("timestamp")


def _runs(pieces: DataFrame, keys: list[str], number: Column) -> DataFrame:
    """The longest runs of pieces with consecutive numbers within ``keys``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("first_day"))
    return (
        pieces.withColumn("run", number - place)
        .groupBy(*keys, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )


def _needed_months(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar-month pieces of all periods, as far as they lie before ``as_of``."""
    periods = contracts.select(
        "tenant_id", "end_date", F.explode(cal.period_starts("start_date", "end_date")).alias("period_start")
    ).select(
        "tenant_id",
        "period_start",
        F.least(cal.period_end_for("period_start", "end_date"), F.lit(as_of - dt.timedelta(days=1))).alias("period_last"),
    )
    return (
        periods.filter("period_start <= period_last")
        .distinct()
        .withColumn(
            "month",
            F.explode(F.sequence(F.trunc("period_start", "month"), F.trunc("period_last", "month"), F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumn("first_day", F.greatest("month", "period_start"))
        .withColumn("last_day", F.least(F.last_day("month"), "period_last"))
    )


def _saved(responses: DataFrame, granularity: str, first: Column, last: Column) -> DataFrame:
    """Days from ``saved_first`` to ``saved_last`` that each usable response holds."""
    items = F.from_json("payload", "items array<string>")["items"]
    return (
        responses.filter((F.col("granularity") == granularity) & is_json(F.col("payload")) & items.isNotNull())
        .select(F.col("tenant_id").alias("owner"), first.alias("saved_first"), last.alias("saved_last"), "fetched_at")
        .filter("saved_first <= saved_last")
    )


def usage_fetch_plan(contracts: DataFrame, responses: DataFrame, as_of: dt.date) -> DataFrame:
    """Date ranges that the reports at ``as_of`` need and no saved response holds.

    Consumption needs the days of every period before ``as_of``, asked for by
    month; the forecast needs the days of its history, asked for by day. A
    month (or the part of it inside a period) counts as saved when one
    response holds all of it and was fetched after it had ended. What is
    missing is merged into the longest unbroken ranges. Once these are saved,
    the plan is empty.

    Needs and responses meet by tenant and month, or tenant and day, so the
    work follows the number of responses and not their pairs.
    """
    months = _needed_months(contracts, as_of)
    monthly = _saved(responses, "MONTHLY", F.to_date("range_start"), F.to_date("range_end")).withColumn(
        "saved_month",
        F.explode(F.sequence(F.trunc("saved_first", "month"), F.trunc("saved_last", "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    holds = (
        (F.col("tenant_id") == F.col("owner"))
        & (F.col("month") == F.col("saved_month"))
        & F.col("first_day").between(F.col("saved_first"), F.col("saved_last"))
        & (F.col("last_day") <= F.col("saved_last"))
        & (F.col("fetched_at") >= _midnight_after("last_day"))
    )
    missing_months = _runs(
        months.join(monthly, holds, "left_anti"),
        ["tenant_id", "period_start", "period_last"],
        F.year("month") * 12 + F.month("month"),
    )

    lower, upper = cal.lookback_window(as_of)
    last = upper - dt.timedelta(days=1)
    days = (
        contracts.select("tenant_id")
        .distinct()
        .withColumn("first_day", F.explode(F.sequence(F.lit(lower), F.lit(last))))
        .withColumn("last_day", F.col("first_day"))
    )
    # Only whole days count: the first starts at or after the range does, the last ends before it.
    starts_inside = F.col("range_start") > F.to_date("range_start").cast("timestamp")
    daily = _saved(
        responses,
        "DAILY",
        F.greatest(F.date_add(F.to_date("range_start"), starts_inside.cast("int")), F.lit(lower)),
        F.least(F.date_sub(F.to_date("range_end"), 1), F.lit(last)),
    ).withColumn("saved_day", F.explode(F.sequence("saved_first", "saved_last")))
    holds = (
        (F.col("tenant_id") == F.col("owner"))
        & (F.col("first_day") == F.col("saved_day"))
        & (F.col("fetched_at") >= _midnight_after("first_day"))
    )
    missing_days = _runs(days.join(daily, holds, "left_anti"), ["tenant_id"], F.unix_date("first_day"))

    plan = missing_months.withColumn("granularity", F.lit("MONTHLY")).unionByName(
        missing_days.withColumn("granularity", F.lit("DAILY")), allowMissingColumns=True
    )
    return plan.select("tenant_id", "granularity", "first_day", "last_day").distinct()
