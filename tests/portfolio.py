"""A small hand-computed portfolio, built in the tests.

Contracts A to D and their usage lines are made up for the tests; the
expected values were worked out by hand from the calendar rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

AS_OF = dt.date(2023, 11, 15)  # a Wednesday; lookback [2023-09-01, 2023-11-01)

CONTRACT_SCHEMA = (
    "contract_id string, client string, tenant_id string, credit decimal(18,2), "
    "start_date date, end_date date, ignore_flag string, updated_at timestamp"
)
LINE_SCHEMA = (
    "line_id bigint, tenant_id string, usage_ts timestamp, amount decimal(18,6), "
    "service string, ingested_at timestamp"
)

D = dt.date
T = dt.datetime
STAMP = T(2023, 12, 1)

CONTRACTS = [
    ("A", "Alpha", "tA", Decimal("58000.00"), D(2023, 1, 1), D(2024, 1, 31), "false", STAMP),
    ("B", "Beta", "tB", Decimal("1000.00"), D(2023, 1, 15), D(2023, 3, 10), "false", STAMP),
    ("C", "Gamma", "tA", Decimal("500.00"), D(2023, 1, 1), D(2023, 12, 31), "true", STAMP),
    ("D", "Delta", "tD", Decimal("0.00"), D(2023, 11, 15), D(2023, 11, 17), "True", STAMP),
]

_RAW = [
    ("tA", T(2022, 12, 31, 23), "999"),  # before the contract
    ("tA", T(2023, 1, 10, 8), "1000"),
    ("tA", T(2023, 8, 31, 23), "500"),  # just before the lookback
    ("tA", T(2023, 9, 1, 0), "70"),  # Friday; lower bound included
    ("tA", T(2023, 9, 4, 1), "40"),  # Monday
    ("tA", T(2023, 9, 4, 13), "60"),  # same Monday: one daily total of 100
    ("tA", T(2023, 9, 11, 9), "200"),  # Monday
    ("tA", T(2023, 9, 12, 9), None),  # the only Tuesday is null
    ("tA", T(2023, 10, 4, 9), "0"),  # Wednesday; zero counts
    ("tA", T(2023, 10, 11, 9), "90"),  # Wednesday
    ("tA", T(2023, 10, 15, 9), "-10"),  # Sunday; negative counts
    ("tA", T(2023, 11, 1, 0), "300"),  # consumed but outside the lookback
    ("tB", T(2023, 1, 10, 9), "50"),  # before a mid-month start
    ("tB", T(2023, 2, 1, 9), "700"),
    ("tB", T(2023, 3, 20, 9), "400"),  # after the end date but counted
    ("tB", T(2023, 3, 31, 12), "100"),  # last day of the period
    ("tB", T(2023, 10, 2, 9), "25"),  # Monday; in the lookback after expiry
]

LINES = [
    (i + 1, t, ts, Decimal(a) if a is not None else None, "compute", ts + dt.timedelta(hours=1))
    for i, (t, ts, a) in enumerate(_RAW)
]
# An exact copy of line 2 arriving again: must count once.
LINES.append(LINES[1])


def frames(spark):
    return (
        spark.createDataFrame(CONTRACTS, CONTRACT_SCHEMA),
        spark.createDataFrame(LINES, LINE_SCHEMA),
    )
