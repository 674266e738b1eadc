"""Alerts when a contract's spend first reaches a share of its credit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.usage import MONEY, by_tenant_month, covered_days


def covered_arrivals(contracts: DataFrame, lines: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Spend of each contract by arrival: ``contract_id, at, amount``.

    ``lines`` hold each line once, with its ``usage_date``. Arrivals known
    ``before`` are added up with theirs.
    """
    arrived = (
        by_tenant_month(lines.filter(F.col("amount").isNotNull()))
        .groupBy("tenant_id", "month", "usage_date", F.col("ingested_at").alias("at"))
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
        .drop("month")
    )
    spent = covered_days(contracts, arrived).select("contract_id", "at", "amount")
    if before is not None:
        spent = spent.union(before.select("contract_id", "at", "amount"))
    return spent.groupBy("contract_id", "at").agg(F.sum("amount").cast(MONEY).alias("amount"))


def first_crossings(contracts: DataFrame, spend: DataFrame, opening: DataFrame, levels: Sequence[int]) -> DataFrame:
    """When each contract's spend first reached each percentage of its credit.

    ``spend`` holds ``contract_id, at, amount``, one row per instant, and
    ``opening`` the ``contract_id, amount`` spent before. Returns
    ``contract_id, level, at, amount``, the amount being all spend up to then.

    Running sums are taken within each hour and then over the hours, so a
    contract with very many lines is spread over tasks by time. Both need the
    same rows: with the filters that their join implies stated here, and the
    hours ordered by their last instant, Spark reads and shuffles them once.
    """
    rows = spend.withColumn("hour", F.date_trunc("hour", "at"))
    rows = rows.filter(F.col("contract_id").isNotNull() & F.col("hour").isNotNull()).repartition("contract_id", "hour")
    within = Window.partitionBy("contract_id", "hour").orderBy("at")
    over_hours = Window.partitionBy("contract_id").orderBy("last").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        rows.groupBy("contract_id", "hour")
        .agg(F.sum("amount").alias("of_hour"), F.max("at").alias("last"))
        .withColumn("before", F.coalesce(F.sum("of_hour").over(over_hours), F.lit(0)))
        .drop("of_hour", "last")
    )
    opening = opening.select("contract_id", F.col("amount").alias("opening"))
    credits = contracts.filter("credit > 0").select("contract_id", "credit")
    running = (
        rows.withColumn("run", F.sum("amount").over(within))
        .join(hours, ["contract_id", "hour"])
        .join(credits, "contract_id")
        .join(opening, "contract_id", "left")
        .withColumn("amount", (F.coalesce("opening", F.lit(0)) + F.col("before") + F.col("run")).cast(MONEY))
    )
    first = [
        F.struct(
            F.lit(level).alias("level"),
            F.min(F.when(F.col("amount") * 100 >= F.col("credit") * level, F.struct("at", "amount"))).alias("reached"),
        )
        for level in levels
    ]
    return (
        running.groupBy("contract_id")
        .agg(F.array(*first).alias("found"))
        .select("contract_id", F.explode("found").alias("found"))
        .filter("found.reached is not null")
        .select("contract_id", "found.level", "found.reached.at", "found.reached.amount")
    )
