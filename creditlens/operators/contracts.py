"""Operators over the contract register.

A register row is ``contract_id, client, tenant_id, credit, start_date,
end_date, ignore_flag, updated_at``. Rows are keyed by ``contract_id``; two
contracts may share a tenant (renewals) or a client name and always stay
separate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions.labels import day_label


def active_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts not switched off: ``ignore_flag`` is not exactly ``true``.

    The test is exact and null-safe: ``True``, `` true``, ``1`` and a missing
    flag all mean active. Expired, future, empty and reversed terms stay.
    """
    return contracts.filter(~F.col("ignore_flag").eqNullSafe("true"))


def with_coverage(contracts: DataFrame) -> DataFrame:
    """Adds ``covered_end``: the last day of the contract's last period.

    Null when the term is empty or reversed. Covered days are
    ``start_date .. covered_end``, both included.
    """
    return contracts.withColumn("covered_end", cal.covered_end("start_date", "end_date"))


def contract_periods(contracts: DataFrame) -> DataFrame:
    """One row per contract and request period, ``period_no`` from 1."""
    starts = contracts.select(
        "contract_id",
        "end_date",
        F.posexplode(cal.period_starts("start_date", "end_date")).alias("pos", "period_start"),
    )
    return starts.select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("period_no"),
        "period_start",
        cal.period_end_for("period_start", "end_date").alias("period_end"),
    )


def contract_progress(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Days elapsed, total and remaining at ``as_of``, never clamped."""
    day = F.lit(as_of)
    elapsed = cal.days_elapsed("start_date", day)
    total = cal.days_total("start_date", "end_date")
    return contracts.select(
        "contract_id",
        elapsed.alias("days_elapsed"),
        total.alias("days_total"),
        (total - elapsed).cast("int").alias("days_remaining"),
        day_label(elapsed, total).alias("day_label"),
    )


def remaining_weekdays(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Seven rows per contract: each weekday's count from ``as_of`` to the end.

    The rows come from a generator over 1..7, not from a join.
    """
    numbered = contracts.select(
        "contract_id", "end_date", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no")
    )
    return numbered.select(
        "contract_id",
        F.col("weekday_no").cast("int").alias("weekday_no"),
        cal.weekday_name("weekday_no").alias("weekday"),
        cal.remaining_weekday_count(F.lit(as_of), "end_date", "weekday_no").alias("day_count"),
    )


def contract_checks(contracts: DataFrame) -> DataFrame:
    """One row per contract and problem that makes its report odd.

    ``empty_term``: no period, nothing consumed. ``zero_credit``: percentage
    undefined. ``flag_missing``: no flag, treated as active. ``flag_unclear``:
    a flag other than exactly ``true`` or ``false``, treated as active.
    """
    flag = F.col("ignore_flag")
    problems = F.array(
        F.when(F.col("end_date") <= F.col("start_date"), F.lit("empty_term")),
        F.when(F.col("credit") == 0, F.lit("zero_credit")),
        F.when(flag.isNull(), F.lit("flag_missing")),
        F.when(flag.isNotNull() & ~flag.isin("true", "false"), F.lit("flag_unclear")),
    )
    return (
        contracts.select("contract_id", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def shared_tenant_contracts(contracts: DataFrame) -> DataFrame:
    """Pairs of contracts of one tenant whose covered days overlap.

    Every overlapping pair has one contract starting inside the other's
    covered days. Each contract is therefore expanded to the months it
    covers and joined, on tenant and month, to the start month of the others:
    candidate rows grow with the overlapping pairs and term lengths, not with
    all pairs of a tenant.
    """
    cov = with_coverage(contracts).filter(F.col("covered_end").isNotNull()).select(
        "contract_id", "tenant_id", "start_date", "covered_end"
    )
    left = cov.select(
        F.col("contract_id").alias("l_id"),
        "tenant_id",
        F.col("start_date").alias("l_start"),
        F.col("covered_end").alias("l_end"),
        F.explode(
            F.sequence(
                F.trunc("start_date", "month"),
                F.trunc("covered_end", "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    right = cov.select(
        F.col("contract_id").alias("r_id"),
        "tenant_id",
        F.col("start_date").alias("r_start"),
        F.col("covered_end").alias("r_end"),
        F.trunc("start_date", "month").alias("month"),
    )
    later_start = (F.col("r_start") > F.col("l_start")) | (
        (F.col("r_start") == F.col("l_start")) & (F.col("l_id") < F.col("r_id"))
    )
    pairs = left.join(right, ["tenant_id", "month"]).filter(
        (F.col("l_id") != F.col("r_id"))
        & F.col("r_start").between(F.col("l_start"), F.col("l_end"))
        & later_start
    )
    return pairs.select(
        F.least("l_id", "r_id").alias("contract_a"),
        F.greatest("l_id", "r_id").alias("contract_b"),
        "tenant_id",
        F.col("r_start").alias("overlap_start"),
        F.least("l_end", "r_end").alias("overlap_end"),
    )
