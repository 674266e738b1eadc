"""The hand-computed portfolio: monthly rows, weekday counts, forecast, statistics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import portfolio as P
from creditlens.operators import contracts as C
from creditlens.operators import forecast as FC
from creditlens.operators import report as R
from creditlens.operators import usage as U


@pytest.fixture(scope="module")
def frames(spark):
    contracts, lines = P.frames(spark)
    return C.active_contracts(contracts), lines


def test_active_contracts_skip_only_exact_true(frames):
    active, _ = frames
    assert sorted(r.contract_id for r in active.collect()) == ["A", "B", "D"]


def test_monthly_consumption(frames):
    active, lines = frames
    got = {
        (r.contract_id, r.time_usage_started.strftime("%Y-%m")): r.computed_amount
        for r in U.monthly_consumption(active, lines).collect()
    }
    assert got == {
        ("A", "2023-01"): Decimal("1000"),
        ("A", "2023-08"): Decimal("500"),
        ("A", "2023-09"): Decimal("370"),
        ("A", "2023-10"): Decimal("80"),
        ("A", "2023-11"): Decimal("300"),
        ("B", "2023-02"): Decimal("700"),
        ("B", "2023-03"): Decimal("500"),
    }


def test_remaining_weekdays(frames):
    active, _ = frames
    got = {}
    for r in C.remaining_weekdays(active, P.AS_OF).collect():
        got.setdefault(r.contract_id, [0] * 7)[r.weekday_no - 1] = r.day_count
    assert got == {
        "A": [11, 11, 11, 12, 11, 11, 11],
        "B": [0] * 7,
        "D": [0, 0, 0, 1, 1, 1, 0],
    }


def test_forecast_detail(frames):
    active, lines = frames
    got = sorted(tuple(r) for r in FC.forecast_detail(active, lines, P.AS_OF).collect())
    assert got == [
        ("A", 1, "Domingo", -10.0, 11, -110.0),
        ("A", 2, "Segunda", 150.0, 11, 1650.0),
        ("A", 4, "Quarta", 45.0, 12, 540.0),
        ("A", 6, "Sexta", 70.0, 11, 770.0),
        ("B", 2, "Segunda", 25.0, 0, 0.0),
    ]


def test_contract_statistics(frames):
    active, lines = frames
    got = sorted(tuple(r) for r in R.contract_statistics(active, lines, P.AS_OF).collect())
    assert got == [
        ("A", "Alpha", 58000.0, 2250.0, 55750.0, "317 de 395", 78, 2850.0, 52900.0, "91.21%"),
        ("B", "Beta", 1000.0, 1200.0, -200.0, "303 de 54", -249, 0.0, -200.0, "-20.00%"),
        ("D", "Delta", 0.0, 0.0, 0.0, "-1 de 2", 3, 0.0, 0.0, None),
    ]


def test_overrun_only_negative_surplus(frames):
    active, lines = frames
    got = [tuple(r) for r in R.overrun_contracts(active, lines, P.AS_OF).collect()]
    assert got == [("B", "Beta", 1000.0, -200.0, 200.0)]


def test_trailing_daily_usage_sums_a_day_once(frames):
    active, lines = frames
    lower, upper = dt.date(2023, 9, 1), dt.date(2023, 11, 1)
    rows = {
        (r.contract_id, r.time_usage_started.date()): r.computed_amount
        for r in U.trailing_daily_usage(active, lines, lower, upper).collect()
    }
    assert rows[("A", dt.date(2023, 9, 4))] == Decimal("100")
    assert ("A", dt.date(2023, 9, 12)) not in rows  # only a null amount
    assert rows[("B", dt.date(2023, 10, 2))] == Decimal("25")
    assert len(rows) == 7  # A: six days, B: one


def test_usage_on_report_date_counts_in_consumption_and_forecast_starts_today(spark):
    # Made-up contract E starting in the future and spending on the report day.
    contracts = spark.createDataFrame(
        [("E", "Eta", "tE", Decimal("100.00"), dt.date(2023, 12, 1), dt.date(2024, 2, 29), None, P.STAMP)],
        P.CONTRACT_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, "tE", dt.datetime(2023, 12, 1, 0), Decimal("5"), None, dt.datetime(2023, 12, 1)),
            (2, "tE", dt.datetime(2023, 10, 2, 0), Decimal("7"), None, dt.datetime(2023, 10, 2)),
        ],
        P.LINE_SCHEMA,
    )
    row = R.contract_statistics(contracts, lines, dt.date(2023, 11, 15)).first()
    # Not started: elapsed is negative, the horizon still starts at as_of.
    assert row.day_label == "-17 de 90"
    assert row.consumed == 5.0
    # Mondays from 2023-11-15 to 2024-02-29: 15; the October Monday mean is 7.
    assert row.forecast == 7.0 * 15


def test_spend_on_report_date_counts_once_in_consumption(spark):
    # Made-up contract F with usage on the report date itself: consumption
    # includes it, and the forecast horizon also starts on that day.
    contracts = spark.createDataFrame(
        [("F", "Phi", "tF", Decimal("1000.00"), dt.date(2023, 1, 1), dt.date(2023, 11, 21), "false", P.STAMP)],
        P.CONTRACT_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, "tF", dt.datetime(2023, 11, 15, 8), Decimal("30"), None, dt.datetime(2023, 11, 15, 9)),
            (2, "tF", dt.datetime(2023, 10, 18, 8), Decimal("12"), None, dt.datetime(2023, 10, 18, 9)),
        ],
        P.LINE_SCHEMA,
    )
    row = R.contract_statistics(contracts, lines, P.AS_OF).first()
    assert row.consumed == 42.0
    # Wednesdays 2023-11-15 (the report date) and none after through 11-21: 1 x 12.
    assert row.forecast == 12.0
    assert row.surplus == 1000.0 - 42.0 - 12.0
