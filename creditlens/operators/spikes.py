"""Days of unusual spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.operators.usage import MONEY, once_by


def spend_spikes(lines: DataFrame, factor: float = 3.0) -> DataFrame:
    """Days on which a tenant spent more than ``factor`` times what the weekday usually costs.

    The usual amount is the mean of the same weekday over the two full months
    before the month of the previous day, the history that a forecast of that
    day would rest on. So a day's row depends on earlier days only. The
    service with the largest sum of the day is named beside it.

    Lines are summed once per tenant, day and service, and the moving history
    is a window over one weekday of one tenant.
    """
    slim = lines.select("line_id", "tenant_id", F.to_date("usage_ts").alias("day"), "service", "amount")
    by_service = (
        once_by(lines, slim, "tenant_id", "day")
        .filter(F.col("amount").isNotNull())
        .groupBy("tenant_id", "day", "service")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )
    # The smallest of these is the dearest service, then the first by name, then the unnamed one.
    costliest = F.min(F.struct((-F.col("amount")).alias("minus"), F.col("service").isNull().alias("unnamed"), "service"))
    days = by_service.groupBy("tenant_id", "day").agg(
        F.sum("amount").cast(MONEY).alias("computed_amount"), costliest.alias("costliest")
    )
    same_weekday = Window.partitionBy("tenant_id", "weekday_no").orderBy("month_no")

    def mean_of_months(first: int, last: int) -> Column:
        months = same_weekday.rangeBetween(first, last)
        return F.sum("computed_amount").over(months).cast("double") / F.nullif(F.count(F.lit(1)).over(months), F.lit(0))

    # The day before the first of a month lies in the month before, and so does its history.
    expected = F.when(F.dayofmonth("day") == 1, mean_of_months(-3, -2)).otherwise(mean_of_months(-2, -1))
    return (
        days.withColumn("weekday_no", cal.weekday_no("day"))
        .withColumn("month_no", F.year("day") * 12 + F.month("day"))
        .withColumn("expected", expected)
        .filter("expected > 0")
        .filter(F.col("computed_amount").cast("double") > factor * F.col("expected"))
        .select(
            "tenant_id",
            "day",
            "computed_amount",
            "expected",
            F.col("costliest.service").alias("service"),
            (-F.col("costliest.minus")).cast(MONEY).alias("service_amount"),
        )
    )
