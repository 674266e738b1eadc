"""Monthly statements that are never changed once issued."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.operators.contracts import with_coverage
from creditlens.operators.usage import MONEY, covered_days, distinct_lines, is_distinct


def monthly_statements(contracts: DataFrame, lines: DataFrame, last_month: dt.date) -> DataFrame:
    """What each contract is told at the end of every month, through ``last_month``.

    A month's statement is issued at the first midnight after it and posts
    every line that was used and had arrived by then and is on no earlier
    statement: ``usage`` for lines of the month itself, ``late_usage`` for
    earlier ones. So lines that arrive later change no statement already
    issued, and all postings add up to what the contract consumed.

    There is a row for every month that the covered days touch, and for later
    ones that still post a line. Lines are summed per tenant, day and posting
    month before they meet the contracts; the running balance needs one row
    per contract and month.
    """
    once = lines if is_distinct(lines) else distinct_lines(lines)
    posted = (
        once.filter(F.col("amount").isNotNull())
        .groupBy(
            "tenant_id",
            F.to_date("usage_ts").alias("usage_date"),
            F.to_date(F.date_trunc("month", F.greatest("usage_ts", "ingested_at"))).alias("month"),
        )
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
        .filter(F.col("month") <= F.lit(last_month))
    )
    in_month = F.trunc("usage_date", "month") == F.col("month")
    postings = covered_days(contracts, posted).select(
        "contract_id",
        "month",
        F.when(in_month, F.col("amount")).alias("usage"),
        F.when(~in_month, F.col("amount")).alias("late_usage"),
    )
    touched = with_coverage(contracts).filter(F.col("covered_end").isNotNull()).select(
        "contract_id", F.explode(cal.months_between("start_date", "covered_end")).alias("month")
    )
    months = (
        touched.filter(F.col("month") <= F.lit(last_month))
        .select("contract_id", "month", F.lit(None).cast(MONEY).alias("usage"), F.lit(None).cast(MONEY).alias("late_usage"))
        .unionByName(postings)
        .groupBy("contract_id", "month")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("usage", "late_usage")))
    )
    so_far = Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("credit") - F.sum(F.col("usage") + F.col("late_usage")).over(so_far)
    return (
        months.join(contracts.select("contract_id", "credit"), "contract_id")
        .withColumn("closing_balance", closing.cast(MONEY))
        .select(
            "contract_id",
            "month",
            (F.col("closing_balance") + F.col("usage") + F.col("late_usage")).cast(MONEY).alias("opening_balance"),
            "usage",
            "late_usage",
            "closing_balance",
        )
    )
