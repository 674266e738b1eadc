"""Usage feeds that have gone quiet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.usage import utc_timestamp


def silent_feeds(contracts: DataFrame, lines: DataFrame, as_of: dt.date, history_days: int = 90) -> DataFrame:
    """Running contracts whose tenant's lines stay away for longer than they ever did lately.

    A broken feed looks like a day without spend and makes the surplus too
    good. ``silent_days`` counts from the last day on which a line of the
    tenant arrived to ``as_of``; ``longest_gap`` is the longest wait between
    two arrival days over the ``history_days`` before that last one. A tenant
    without any line has nulls there. Only lines that arrived before ``as_of``
    count, whatever their amount, so a report can be repeated later.

    Lines are reduced to one row per tenant and arrival day before anything
    is compared.
    """
    arrived = lines.filter(F.col("ingested_at") < utc_timestamp(as_of))
    days = arrived.select("tenant_id", F.to_date("ingested_at").alias("day")).distinct()
    of_tenant = Window.partitionBy("tenant_id")
    waits = days.select(
        "tenant_id",
        "day",
        F.lag("day").over(of_tenant.orderBy("day")).alias("before"),
        F.max("day").over(of_tenant).alias("last_arrival"),
    )
    recent = F.col("before") >= F.date_sub("last_arrival", history_days)
    feeds = waits.groupBy("tenant_id", "last_arrival").agg(
        F.coalesce(F.max(F.when(recent, F.datediff("day", "before"))), F.lit(1)).alias("longest_gap")
    )
    running = contracts.filter((F.col("start_date") < F.lit(as_of)) & (F.col("end_date") >= F.lit(as_of)))
    silent = F.datediff(F.lit(as_of), "last_arrival")
    return (
        running.select("contract_id", "tenant_id")
        .join(feeds, "tenant_id", "left")
        .filter(F.col("last_arrival").isNull() | (silent > F.col("longest_gap")))
        .select("contract_id", "tenant_id", "last_arrival", silent.alias("silent_days"), "longest_gap")
    )
