"""Operators over raw cost lines.

A cost line is ``line_id, tenant_id, usage_ts, amount, service, ingested_at``.
Lines sharing a ``line_id`` are copies and count once. Dates are UTC.

Every contract-level result is built from *tenant-day totals*: lines are
shuffled once, by tenant and day, and both deduplicated and summed where they
arrive. Copies of a line share its tenant and day, and a hot tenant is spread
over its days. Everything after that works on at most one row per tenant and
day, which bounds the heaviest tenant's rows in every later join.
"""

from __future__ import annotations

import datetime as dt
import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.contracts import contract_periods, with_coverage

MONEY = "decimal(28,6)"

# Usage-summary granularities: truncation unit of the bucket start.
GRANULARITY_UNITS = {"HOURLY": "hour", "DAILY": "day", "MONTHLY": "month"}


# DataFrames known to hold each line_id once (the clean table written by the
# ingest job); deduplicating them again would shuffle the whole table for
# nothing.
_DISTINCT: weakref.WeakSet = weakref.WeakSet()


def mark_distinct(lines: DataFrame) -> DataFrame:
    """Declare that ``lines`` holds each ``line_id`` once; returns ``lines``."""
    _DISTINCT.add(lines)
    return lines


def is_distinct(lines: DataFrame) -> bool:
    return lines in _DISTINCT


def utc_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """A UTC timestamp literal, whatever the zone of the Python process; no zone means UTC."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("timestamp")


def _date(value) -> Column:
    return F.to_date(utc_timestamp(value))


def in_range(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines with ``start <= usage_ts < end``; either bound may be omitted.

    The bounds are literals on the raw column, so they reach the parquet scan.
    On the clean table, which is partitioned by ``usage_date``, the same
    bounds on the date prune whole partitions.
    """
    cond = F.lit(True)
    dated = "usage_date" in lines.columns
    if start is not None:
        cond = cond & (F.col("usage_ts") >= utc_timestamp(start))
        if dated:
            cond = cond & (F.col("usage_date") >= _date(start))
    if end is not None:
        cond = cond & (F.col("usage_ts") < utc_timestamp(end))
        if dated:
            cond = cond & (F.col("usage_date") <= _date(end))
    inside = lines.filter(cond)
    return mark_distinct(inside) if is_distinct(lines) else inside


def once_by(source: DataFrame, slim: DataFrame, *keys: str) -> DataFrame:
    """``slim`` (derived from ``source``) with each line once, ready to be grouped by ``keys``.

    The long tenant ids make up most of a line, so the lines are shuffled on
    ``keys`` at once: removing copies and grouping then need no second shuffle.
    ``keys`` are values of the line, equal in all its copies.
    """
    return slim if is_distinct(source) else distinct_projection(slim.repartition(*keys))


def by_tenant_month(rows: DataFrame) -> DataFrame:
    """Rows with a ``usage_date``, dealt by tenant and ``month``.

    Tables kept in the order of their tenants hold a tenant's month together.
    Their rows also travel side by side then, and the repeated tenant id takes
    hardly any room in the shuffle.
    """
    return rows.withColumn("month", F.trunc("usage_date", "month")).repartition("tenant_id", "month")


def distinct_projection(slim: DataFrame) -> DataFrame:
    """Each line once, for a projection of ``line_id`` and values of the line.

    Copies of a line carry the same values, so equal projected rows are the
    same line. A ``distinct`` over every column plans as a hash aggregation
    with an empty buffer (no sort on either side of the shuffle), where a
    deduplication on ``line_id`` alone keeps the other columns in ``first``
    buffers that string and wide decimal columns force into sort-based
    aggregation.
    """
    return slim.distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once, whole rows, with the earliest ``ingested_at``.

    A copy that arrives later carries another ``ingested_at`` and otherwise
    the same values, so the line is grouped on every other column and keeps
    the time it was first seen: a hash aggregation with a timestamp buffer,
    deterministic whatever order the copies come in.
    """
    if "ingested_at" not in lines.columns:
        return distinct_projection(lines)
    keys = [c for c in lines.columns if c != "ingested_at"]
    return lines.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at")).select(*lines.columns)


def distinct_side_by_side(lines: DataFrame, *keys: str) -> DataFrame:
    """Each line once, as :func:`distinct_lines`, shuffled by ``keys`` with a tenant's lines together.

    ``lines`` have a ``usage_date`` and a ``share``, which is equal for all lines
    of a tenant. Sorted by it before the shuffle, lines with the same long tenant
    id travel side by side, and the repeated id takes hardly any room, however
    many tenants there are.
    """
    dealt = lines.sortWithinPartitions("share").repartition(*keys)
    # Spark leaves out a sort before an aggregation that gives the same in any order.
    # It can't tell that for ``first``, here of a value that all rows of a group share.
    sums = [F.first("usage_date").alias("first_date")]
    if "ingested_at" in lines.columns:
        sums.append(F.min("ingested_at").alias("ingested_at"))
    once = dealt.groupBy(*[c for c in lines.columns if c != "ingested_at"]).agg(*sums)
    return once.drop("usage_date").withColumnRenamed("first_date", "usage_date").select(*lines.columns)


def tenant_daily(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Tenant-day totals: ``tenant_id, usage_date, amount, n_amounts, n_lines``.

    ``amount`` is the sum of non-null amounts of distinct lines, null when all
    are null; ``n_amounts`` counts those non-null lines.
    """
    slim = in_range(lines, start, end).select(
        "line_id", "tenant_id", F.to_date("usage_ts").alias("usage_date"), "amount"
    )
    return (
        once_by(lines, slim, "tenant_id", "usage_date")
        .groupBy("tenant_id", "usage_date")
        .agg(
            F.sum("amount").cast(MONEY).alias("amount"),
            F.count("amount").alias("n_amounts"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def usage_summary(lines: DataFrame, start, end, granularity: str) -> DataFrame:
    """Spend per tenant and UTC calendar bucket within ``[start, end)``.

    ``granularity`` is ``HOURLY``, ``DAILY`` or ``MONTHLY``. A bucket cut by
    the range keeps its calendar bounds but sums only lines inside the range;
    the sum is null when every amount in it is null.
    """
    unit = GRANULARITY_UNITS[granularity.upper()]
    slim = in_range(lines, start, end).select(
        "line_id", "tenant_id", F.date_trunc(unit, "usage_ts").alias("time_usage_started"), "amount"
    )
    sums = (
        once_by(lines, slim, "tenant_id", "time_usage_started")
        .groupBy("tenant_id", "time_usage_started")
        .agg(F.sum("amount").cast(MONEY).alias("computed_amount"))
    )
    started = F.col("time_usage_started")
    if unit == "hour":
        ended = started + F.expr("INTERVAL 1 HOUR")
    elif unit == "day":
        ended = started + F.expr("INTERVAL 1 DAY")
    else:
        ended = F.add_months(F.to_date(started), 1).cast("timestamp")
    return sums.select("tenant_id", "time_usage_started", ended.alias("time_usage_ended"), "computed_amount")


def covered_days(contracts: DataFrame, daily: DataFrame) -> DataFrame:
    """Tenant-day rows joined to every contract covering them.

    Equi-join on ``tenant_id`` plus a range condition on the covered days, so
    the planner uses a hash or sort-merge join, never a nested loop. Adaptive
    execution broadcasts the contract side when its runtime size is small.
    """
    cov = (
        with_coverage(contracts)
        .filter(F.col("covered_end").isNotNull())
        .select(
            "contract_id",
            F.col("tenant_id").alias("c_tenant"),
            "start_date",
            "end_date",
            "covered_end",
        )
    )
    joined = daily.join(
        cov,
        (daily["tenant_id"] == cov["c_tenant"])
        & daily["usage_date"].between(cov["start_date"], cov["covered_end"]),
    )
    return joined.drop("c_tenant")


def covered_months(contracts: DataFrame, daily: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Spend per contract and month: ``contract_id, month, amount``, of covered days.

    ``daily`` is dealt by tenant and ``month`` (see :func:`by_tenant_month`), and
    ``months`` are those in it. A contract comes to it once for each of these months
    that it covers. So the many rows of ``daily`` with their long tenant ids are not
    shuffled again, however large the register is.
    """
    held = F.array(*map(F.lit, months)).cast("array<date>")
    terms = with_coverage(contracts).select("contract_id", "tenant_id", "start_date", "covered_end")
    covered = F.filter(held, lambda m: m.between(F.trunc("start_date", "month"), F.col("covered_end")))
    terms = terms.withColumn("month", F.explode(covered))
    # Without the hint, Spark would judge by the size of the register, not by that of
    # its months, whether every task gets a copy of them.
    return (
        daily.join(terms.hint("merge"), ["tenant_id", "month"])
        .filter(F.col("usage_date").between(F.col("start_date"), F.col("covered_end")))
        .groupBy("contract_id", "month")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )


def _month_rows(grouped: DataFrame, month_col: str = "month") -> DataFrame:
    start = F.col(month_col).cast("timestamp")
    return grouped.select(
        "contract_id",
        start.alias("time_usage_started"),
        F.add_months(F.col(month_col), 1).cast("timestamp").alias("time_usage_ended"),
        F.col("computed_amount").cast(MONEY).alias("computed_amount"),
    )


def monthly_consumption(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly spend of each contract's tenant over its covered days.

    One row per contract and calendar month with at least one non-null
    amount; zero and negative sums stay.
    """
    daily = tenant_daily(lines).filter(F.col("amount").isNotNull())
    grouped = (
        covered_days(contracts, daily)
        .groupBy("contract_id", F.trunc("usage_date", "month").alias("month"))
        .agg(F.sum("amount").alias("computed_amount"))
    )
    return _month_rows(grouped)


def trailing_daily_usage(contracts: DataFrame, lines: DataFrame, lower, upper) -> DataFrame:
    """Daily spend of each contract's tenant within ``[lower, upper)``.

    Contract dates do not limit the window. Days without a non-null amount
    give no row.
    """
    daily = tenant_daily(lines, lower, upper).filter(F.col("amount").isNotNull())
    c = contracts.select("contract_id", F.col("tenant_id").alias("c_tenant"))
    joined = daily.join(c, daily["tenant_id"] == c["c_tenant"])
    return joined.select(
        "contract_id",
        F.col("usage_date").cast("timestamp").alias("time_usage_started"),
        F.date_add("usage_date", 1).cast("timestamp").alias("time_usage_ended"),
        F.col("amount").alias("computed_amount"),
    )


def consumption_by_period(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend of each contract within each of its request periods (0 if none)."""
    periods = contract_periods(contracts).join(
        contracts.select("contract_id", F.col("tenant_id").alias("c_tenant")), "contract_id"
    )
    daily = tenant_daily(lines).filter(F.col("amount").isNotNull())
    spent = (
        daily.join(
            periods,
            (daily["tenant_id"] == periods["c_tenant"])
            & daily["usage_date"].between(periods["period_start"], periods["period_end"]),
        )
        .groupBy("contract_id", "period_no")
        .agg(F.sum("amount").alias("consumed"))
    )
    return (
        periods.join(spent, ["contract_id", "period_no"], "left")
        .select(
            "contract_id",
            "period_no",
            "period_start",
            "period_end",
            F.coalesce(F.col("consumed"), F.lit(0)).cast(MONEY).alias("consumed"),
        )
    )


def uncovered_usage(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend per tenant and month that no contract covers.

    The anti-join runs on tenant-day totals, not on lines.
    """
    daily = tenant_daily(lines).filter(F.col("amount").isNotNull())
    cov = (
        with_coverage(contracts)
        .filter(F.col("covered_end").isNotNull())
        .select(F.col("tenant_id").alias("c_tenant"), "start_date", "covered_end")
    )
    loose = daily.join(
        cov,
        (daily["tenant_id"] == cov["c_tenant"])
        & daily["usage_date"].between(cov["start_date"], cov["covered_end"]),
        "left_anti",
    )
    return loose.groupBy("tenant_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("amount").cast(MONEY).alias("uncovered_amount"),
        F.sum("n_amounts").cast("bigint").alias("line_count"),
    )


def credit_exhaustion_date(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """First covered day on which cumulative spend reached the credit.

    The running sum is a window per contract over its covered days with
    usage, so a partition holds at most one row per day of one term.
    """
    from pyspark.sql import Window

    daily = tenant_daily(lines).filter(F.col("amount").isNotNull())
    days = covered_days(contracts.filter(F.col("credit") > 0), daily)
    credit = contracts.select("contract_id", "credit")
    w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = days.join(credit, "contract_id").withColumn("spent", F.sum("amount").over(w))
    first = (
        running.filter(F.col("spent") >= F.col("credit"))
        .groupBy("contract_id")
        .agg(F.min("usage_date").alias("exhausted_on"))
    )
    return (
        contracts.select("contract_id", "end_date")
        .join(first, "contract_id", "left")
        .select(
            "contract_id",
            "exhausted_on",
            F.datediff("end_date", "exhausted_on").cast("int").alias("days_before_end"),
        )
    )


def late_usage_restatement(contracts: DataFrame, lines: DataFrame, cutoff) -> DataFrame:
    """Contract months whose consumption changed after ``cutoff``.

    Both versions come from one pass: each distinct line carries whether it
    had arrived by the cutoff.
    """
    slim = lines.select(
        "line_id",
        "tenant_id",
        F.to_date("usage_ts").alias("usage_date"),
        "amount",
        (F.col("ingested_at") <= utc_timestamp(cutoff)).alias("on_time"),
    )
    if is_distinct(lines):
        per_line = slim.filter(F.col("amount").isNotNull())
    else:
        # A line counts at the cutoff if any copy of it had arrived by then.
        per_line = (
            slim.filter(F.col("amount").isNotNull())
            .repartition("tenant_id", "usage_date")
            .groupBy("line_id", "tenant_id", "usage_date", "amount")
            .agg(F.max("on_time").alias("on_time"))
        )
    cut_amount = F.when(F.col("on_time"), F.col("amount"))
    daily = per_line.groupBy("tenant_id", "usage_date").agg(
        F.sum(cut_amount).alias("amount_cut"),
        F.sum("amount").alias("amount_now"),
    )
    monthly = (
        covered_days(contracts, daily)
        .groupBy("contract_id", F.trunc("usage_date", "month").alias("month"))
        .agg(
            F.sum("amount_cut").cast(MONEY).alias("amount_at_cutoff"),
            F.sum("amount_now").cast(MONEY).alias("amount_now"),
        )
    )
    return monthly.filter(~F.col("amount_at_cutoff").eqNullSafe(F.col("amount_now"))).select(
        "contract_id",
        F.col("month").cast("timestamp").alias("time_usage_started"),
        "amount_at_cutoff",
        "amount_now",
    )


def contract_service_mix(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend per contract, calendar month and service over covered days.

    Shows which services drive a contract's consumption; a null service is
    its own group. Lines are reduced to tenant-day-service totals before the
    join, like the monthly consumption.
    """
    slim = lines.select(
        "line_id", "tenant_id", F.to_date("usage_ts").alias("usage_date"), "service", "amount"
    )
    daily = (
        once_by(lines, slim, "tenant_id", "usage_date")
        .filter(F.col("amount").isNotNull())
        .groupBy("tenant_id", "usage_date", "service")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    )
    grouped = covered_days(contracts, daily).groupBy(
        "contract_id", F.trunc("usage_date", "month").alias("month"), "service"
    ).agg(F.sum("amount").cast(MONEY).alias("computed_amount"), F.sum("n_lines").cast("bigint").alias("line_count"))
    return grouped.select(
        "contract_id",
        F.col("month").cast("timestamp").alias("time_usage_started"),
        "service",
        "computed_amount",
        "line_count",
    )
