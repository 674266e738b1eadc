"""Charging each tenant's spend once to the credits of its contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.contracts import with_coverage
from creditlens.operators.usage import MONEY, tenant_daily


def _covers(owner: Column, day: Column) -> Column:
    return day["usage_date"].between(owner["start_date"], owner["covered_end"])


def _charge_day(owners: Column):
    """One step of the fold over a tenant's days: what each contract is charged after the day."""

    def step(charged: Column, day: Column) -> Column:
        pairs = F.zip_with(owners, charged, lambda owner, so_far: F.struct(owner.alias("owner"), so_far.alias("so_far")))
        last = F.try_element_at(F.filter(owners, lambda owner: _covers(owner, day)), F.lit(-1))["contract_id"]

        def charge(state: Column, pair: Column) -> Column:
            owner, so_far, rest = pair["owner"], pair["so_far"], state["rest"]
            left = F.greatest(owner["credit"] - so_far, F.lit(0)).cast(MONEY)
            # A refund goes to the first contract, and the last one takes what no credit is left for.
            share = F.when((rest < 0) | (owner["contract_id"] == last), rest).otherwise(F.least(rest, left))
            share = F.when(_covers(owner, day), share).otherwise(F.lit(0)).cast(MONEY)
            return F.struct(
                (rest - share).cast(MONEY).alias("rest"),
                F.concat(state["charged"], F.array((so_far + share).cast(MONEY))).alias("charged"),
            )

        start = F.struct(day["amount"].cast(MONEY).alias("rest"), F.array().cast(f"array<{MONEY}>").alias("charged"))
        return F.when(last.isNull(), charged).otherwise(F.aggregate(pairs, start, charge, lambda state: state["charged"]))

    return step


def credit_drawdown(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """What each contract is charged when a tenant's spend counts only once.

    A day's spend goes to the contracts covering the day, the earliest end
    first (then the lowest id): each pays at most the credit it has left, and
    the last pays the rest. A day of refunds gives credit back to the first.
    Contracts that share no covered day are charged all their consumption.

    Days must be charged in order, so a tenant is one row that holds its
    contracts and one total for each day: bounded by the calendar, whatever
    its number of lines.
    """
    covering = with_coverage(contracts).filter(F.col("covered_end").isNotNull())
    owners = covering.groupBy("tenant_id").agg(
        F.array_sort(
            F.collect_list(F.struct("end_date", "contract_id", "start_date", "covered_end", F.col("credit").cast(MONEY).alias("credit")))
        ).alias("owners")
    )
    days = (
        tenant_daily(lines)
        .filter(F.col("amount").isNotNull())
        .groupBy(F.col("tenant_id").alias("spender"))
        .agg(F.array_sort(F.collect_list(F.struct("usage_date", "amount"))).alias("days"))
    )
    nothing = F.transform("owners", lambda owner: F.lit(0).cast(MONEY))
    charges = (
        owners.join(days, F.col("tenant_id") == F.col("spender"))
        .select("owners", F.aggregate("days", nothing, _charge_day(F.col("owners"))).alias("charged"))
        .select(F.explode(F.arrays_zip("owners", "charged")).alias("one"))
        .select(F.col("one.owners.contract_id").alias("contract_id"), F.col("one.charged").alias("charged"))
    )
    charged = F.coalesce("charged", F.lit(0)).cast(MONEY)
    return contracts.select("contract_id", "credit").join(charges, "contract_id", "left").select(
        "contract_id", "credit", charged.alias("charged"), (F.col("credit") - charged).cast(MONEY).alias("balance")
    )
