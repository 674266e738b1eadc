"""Calendar rules: request periods, lookback, weekday counts, labels."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions.labels import percent_label
from creditlens.operators import contracts as C

D = dt.date


def periods_by_loop(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Request periods by walking the term one period at a time."""

    def last_of_month(d: dt.date) -> dt.date:
        return d.replace(day=calendar.monthrange(d.year, d.month)[1])

    out, s = [], start
    while s < end:
        limit = s + dt.timedelta(days=366)
        latest = limit if last_of_month(limit) == limit else limit.replace(day=1) - dt.timedelta(days=1)
        e = min(last_of_month(end), latest)
        out.append((s, e))
        s = e + dt.timedelta(days=1)
    return out


CASES = [
    (D(2023, 1, 1), D(2024, 1, 31), [(D(2023, 1, 1), D(2023, 12, 31)), (D(2024, 1, 1), D(2024, 1, 31))]),
    (D(2023, 1, 15), D(2023, 3, 10), [(D(2023, 1, 15), D(2023, 3, 31))]),
    (D(2023, 1, 1), D(2023, 6, 1), [(D(2023, 1, 1), D(2023, 6, 30))]),
    (D(2023, 1, 1), D(2024, 1, 1), [(D(2023, 1, 1), D(2023, 12, 31))]),
    (
        D(2023, 1, 30),
        D(2025, 6, 15),
        [(D(2023, 1, 30), D(2024, 1, 31)), (D(2024, 2, 1), D(2025, 1, 31)), (D(2025, 2, 1), D(2025, 6, 30))],
    ),
    (D(2023, 1, 29), D(2024, 3, 15), [(D(2023, 1, 29), D(2023, 12, 31)), (D(2024, 1, 1), D(2024, 3, 31))]),
    (D(2024, 2, 29), D(2025, 3, 15), [(D(2024, 2, 29), D(2025, 2, 28)), (D(2025, 3, 1), D(2025, 3, 31))]),
    (D(2023, 5, 1), D(2023, 5, 1), []),
    (D(2026, 5, 1), D(2023, 5, 1), []),
]


def _contracts(spark, pairs):
    rows = [(f"c{i:05d}", "x", "t", Decimal("1.00"), s, e, None, None) for i, (s, e) in enumerate(pairs)]
    return spark.createDataFrame(
        rows,
        "contract_id string, client string, tenant_id string, credit decimal(18,2), "
        "start_date date, end_date date, ignore_flag string, updated_at timestamp",
    )


def _periods(spark, pairs):
    got = {}
    for r in C.contract_periods(_contracts(spark, pairs)).collect():
        got.setdefault(r.contract_id, []).append((r.period_no, r.period_start, r.period_end))
    return {k: [(s, e) for _, s, e in sorted(v)] for k, v in got.items()}


def test_period_cases(spark):
    got = _periods(spark, [(s, e) for s, e, _ in CASES])
    for i, (_, _, expected) in enumerate(CASES):
        assert got.get(f"c{i:05d}", []) == expected


def test_periods_match_loop_and_laws(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        s = D(2020, 1, 1) + dt.timedelta(days=rng.randrange(0, 2500))
        e = s + dt.timedelta(days=rng.randrange(-40, 1500))
        pairs.append((s, e))
    got = _periods(spark, pairs)
    cov = {
        r.contract_id: r.covered_end
        for r in C.with_coverage(_contracts(spark, pairs)).select("contract_id", "covered_end").collect()
    }
    for i, (s, e) in enumerate(pairs):
        key = f"c{i:05d}"
        expected = periods_by_loop(s, e)
        assert got.get(key, []) == expected, (s, e)
        for (a, b), (c, _) in zip(expected, expected[1:]):
            assert c == b + dt.timedelta(days=1)
        for a, b in expected:
            assert (b + dt.timedelta(days=1)).day == 1 and (b - a).days <= 366
        assert cov[key] == (expected[-1][1] if expected else None)


@pytest.mark.parametrize(
    "as_of,lower,upper",
    [
        (D(2023, 11, 15), D(2023, 9, 1), D(2023, 11, 1)),
        (D(2023, 11, 2), D(2023, 9, 1), D(2023, 11, 1)),
        (D(2023, 11, 1), D(2023, 8, 1), D(2023, 10, 1)),
        (D(2024, 1, 1), D(2023, 10, 1), D(2023, 12, 1)),
        (D(2024, 3, 2), D(2024, 1, 1), D(2024, 3, 1)),
    ],
)
def test_lookback_window(as_of, lower, upper):
    assert cal.lookback_window(as_of) == (lower, upper)


def test_weekday_counts_match_listing(spark):
    rng = random.Random(11)
    as_of = D(2023, 11, 15)
    ends = [as_of + dt.timedelta(days=rng.randrange(-30, 800)) for _ in range(500)] + [as_of, as_of - dt.timedelta(days=1)]
    contracts = _contracts(spark, [(D(2023, 1, 1), e) for e in ends])
    got = {(r.contract_id, r.weekday_no): r.day_count for r in C.remaining_weekdays(contracts, as_of).collect()}
    for i, e in enumerate(ends):
        listing = [0] * 7
        d = as_of
        while d <= e:
            listing[(d.isoweekday() % 7)] += 1  # Sunday first
            d += dt.timedelta(days=1)
        assert [got[(f"c{i:05d}", w)] for w in range(1, 8)] == listing
        assert sum(listing) == max((e - as_of).days + 1, 0)


def test_percent_labels(spark):
    values = [0.125, 2.675, -0.001, 1234.5, 91.2068965517, None, -20.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(percent_label(F.col("x"))).collect()]
    expected = [None if v is None else f"{v:.2f}%" for v in values]
    assert got == expected
    assert got[:4] == ["0.12%", "2.67%", "-0.00%", "1234.50%"]


def test_shuffle_sizing(spark, sf001):
    from creditlens.session import input_bytes, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, f"{sf001}/cost_lines.parquet")
        assert size > 0
        assert size_shuffles(spark, size) == 2 * spark.sparkContext.defaultParallelism
        assert size_shuffles(spark, 10 * 1024**4) == 10 * 1024**4 // (128 * 1024**2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
