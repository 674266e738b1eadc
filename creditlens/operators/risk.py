"""How likely contracts are to overrun their credit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions.random_sums import chance_above
from creditlens.operators.report import report_parts, surplus_frame
from creditlens.operators.usage import in_range, tenant_daily

# Amounts are compared in millionths, the unit of a cost line.
UNIT = 1_000_000


def _chances(history: pd.Series, days: pd.Series, balance: pd.Series) -> pd.Series:
    def units(amounts) -> np.ndarray:
        return np.rint(np.asarray(amounts, float) * UNIT).astype(np.int64)

    return pd.Series(
        [
            chance_above([(units(amounts), int(n)) for amounts, n in zip(of_weekday, left)], int(round(credit * UNIT)))
            for of_weekday, left, credit in zip(history, days, balance)
        ],
        dtype=float,
    )


def overrun_probability(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance that each running contract spends more than its balance by its end.

    Every day left spends what a random day of the same weekday spent in the
    forecast's history. The mean of these futures is the forecast; their
    spread tells how far to trust it. Only usage before ``as_of`` counts.

    A contract brings at most nine amounts for each weekday to the Python
    function that adds the random days up, however many lines it has.
    """
    running = contracts.filter(F.col("end_date") >= F.lit(as_of))
    before = in_range(lines, end=as_of)
    frame = surplus_frame(running, report_parts(running, before, as_of)).select("contract_id", "balance", "forecast")

    daily = tenant_daily(lines, *cal.lookback_window(as_of)).filter(F.col("amount").isNotNull())
    by_weekday = [
        F.collect_list(F.when(cal.weekday_no("usage_date") == number, F.col("amount").cast("double"))) for number in range(1, 8)
    ]
    history = daily.groupBy(F.col("tenant_id").alias("spender")).agg(F.array(*by_weekday).alias("history"))
    days_left = [cal.remaining_weekday_count(F.lit(as_of), "end_date", F.lit(number)) for number in range(1, 8)]
    no_history = F.array(*[F.array().cast("array<double>")] * 7)
    chance = F.pandas_udf(_chances, "double")
    return (
        running.join(history, F.col("tenant_id") == F.col("spender"), "left")
        .select("contract_id", F.coalesce("history", no_history).alias("history"), F.array(*days_left).alias("days_left"))
        .join(frame, "contract_id")
        .select("contract_id", "balance", "forecast", chance("history", "days_left", "balance").alias("overrun_probability"))
    )
