"""Saved usage-summary buckets: checks against the raw cost lines, and use in their place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import lookback_window
from creditlens.operators.contracts import with_coverage
from creditlens.operators.history import tenant_key
from creditlens.operators.usage import MONEY, is_distinct, mark_distinct, once_by, utc_timestamp

BUCKET_KEYS = ["tenant_id", "granularity", "time_usage_started", "computed_amount"]


def tenant_hourly(lines: DataFrame) -> DataFrame:
    """Sum of non-null amounts of distinct lines per tenant and UTC hour, with the ``day`` of the hour."""
    hour = F.date_trunc("hour", "usage_ts").alias("hour")
    slim = lines.select("line_id", "tenant_id", F.to_date("usage_ts").alias("day"), hour, "amount")
    return (
        once_by(lines, slim, "tenant_id", "day")
        .groupBy("tenant_id", "day", "hour")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )


def _days_of(buckets: DataFrame) -> DataFrame:
    """Each bucket once for every UTC day that it touches."""
    last = F.greatest(F.col("time_usage_ended") - F.expr("INTERVAL 1 MICROSECOND"), F.col("time_usage_started"))
    return buckets.withColumn("day", F.explode(F.sequence(F.to_date("time_usage_started"), F.to_date(last))))


def _amounts_inside(buckets: DataFrame, amounts: DataFrame, at: str) -> DataFrame:
    """Amounts whose time ``at`` lies inside each bucket, met by tenant and day.

    The tenants of ``amounts`` are digests. A bucket without any amount gives a
    null one, on its first day.
    """
    spent = amounts.select(F.col("tenant_id").alias("spender"), F.col("day").alias("spent_on"), F.col(at).alias("at"), "amount")
    inside = (
        (F.col("tenant") == F.col("spender"))
        & (F.col("day") == F.col("spent_on"))
        & (F.col("at") >= F.col("time_usage_started"))
        & (F.col("at") < F.col("time_usage_ended"))
    )
    met = _days_of(buckets.withColumn("tenant", tenant_key())).join(spent, inside, "left")
    # Most days of a long bucket may be without usage: these rows need not travel to its sum.
    needed = F.col("amount").isNotNull() | F.col("day").eqNullSafe(F.to_date("time_usage_started"))
    return met.filter(needed).select(*BUCKET_KEYS, "amount")


def _on_hours() -> Column:
    on_hours = (
        (F.col("time_usage_started") == F.date_trunc("hour", "time_usage_started"))
        & (F.col("time_usage_ended") == F.date_trunc("hour", "time_usage_ended"))
        & (F.col("time_usage_started") < F.col("time_usage_ended"))
    )
    return F.coalesce(on_hours, F.lit(False))


def _off_the_hour(buckets: DataFrame) -> DataFrame:
    """Buckets with an amount that do not start and end on full hours, or have no length."""
    return buckets.filter(F.col("computed_amount").isNotNull() & ~_on_hours())


def response_reconciliation(buckets: DataFrame, lines: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Buckets whose saved amount differs from the total rebuilt from lines.

    Buckets are expanded to the days they touch and joined to the hourly totals
    of the lines on tenant and day. The lines are dealt by the same key, so they
    are shuffled once, and a tenant with most of the lines is spread over many
    tasks. They carry a digest of their long tenant id; the buckets keep the id.

    Buckets that do not start and end on full hours are compared with single
    lines; one without any length holds none. Whether there are any is looked up
    in ``items``, the saved items that the buckets were chosen from, if given:
    that takes no shuffle.
    """
    known = buckets.filter(F.col("computed_amount").isNotNull())
    spent = lines.withColumn("tenant_id", tenant_key())
    if is_distinct(lines):
        mark_distinct(spent)
    hourly = tenant_hourly(spent)
    if _off_the_hour(buckets if items is None else items).isEmpty():
        totals = _amounts_inside(known, hourly, "hour")
    else:
        slim = spent.select("line_id", "tenant_id", F.to_date("usage_ts").alias("day"), "usage_ts", "amount")
        single = once_by(spent, slim, "tenant_id", "day")
        totals = _amounts_inside(known.filter(_on_hours()), hourly, "hour").unionByName(
            _amounts_inside(_off_the_hour(buckets), single, "usage_ts")
        )
    per_bucket = totals.groupBy(*BUCKET_KEYS).agg(
        F.sum("amount").cast(MONEY).alias("line_amount")
    )
    difference = (F.col("computed_amount") - F.coalesce(F.col("line_amount"), F.lit(0))).cast(
        "decimal(38,6)"
    )
    return per_bucket.select(
        "tenant_id",
        "granularity",
        "time_usage_started",
        "computed_amount",
        "line_amount",
        difference.alias("difference"),
    ).filter(F.col("line_amount").isNull() | (F.col("difference") != 0))


def _buckets_of(contracts: DataFrame, buckets: DataFrame, granularity: str) -> DataFrame:
    known = buckets.filter((F.col("granularity") == granularity) & F.col("computed_amount").isNotNull())
    return known.select("tenant_id", "time_usage_started", "time_usage_ended", F.col("computed_amount").cast(MONEY)).join(
        contracts, "tenant_id"
    )


BUCKET_COLUMNS = ["contract_id", "time_usage_started", "time_usage_ended", "computed_amount"]


def bucket_consumption(contracts: DataFrame, buckets: DataFrame) -> DataFrame:
    """The monthly buckets that start in a month touched by each contract's periods."""
    covered = with_coverage(contracts).filter(F.col("covered_end").isNotNull())
    day = F.to_date("time_usage_started")
    touched = day.between(F.trunc("start_date", "month"), F.last_day("covered_end"))
    return _buckets_of(covered, buckets, "MONTHLY").filter(touched).select(*BUCKET_COLUMNS)


def bucket_history(contracts: DataFrame, buckets: DataFrame, as_of: dt.date) -> DataFrame:
    """The daily buckets that start in the lookback of ``as_of``, for every contract of their tenant."""
    lower, upper = lookback_window(as_of)
    started = F.col("time_usage_started")
    recent = buckets.filter((started >= utc_timestamp(lower)) & (started < utc_timestamp(upper)))
    return _buckets_of(contracts, recent, "DAILY").select(*BUCKET_COLUMNS)
