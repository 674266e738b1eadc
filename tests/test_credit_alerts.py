"""Credit alerts do not depend on how the stream is cut, and come once."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import oracle
import portfolio as P
from creditlens.operators.contracts import active_contracts
from creditlens.plans import merge_jobs
from creditlens.plans.reference import reference_sql
from creditlens.sources.tables import read_contracts, read_cost_lines
from creditlens.streaming import credit_alerts as A

T = dt.datetime


def merged(spark, state, contracts, batches):
    derive = A._contribution(contracts, state, A.LEVELS)
    for i, batch in enumerate(batches):
        merge_jobs.merge_batch(spark, state, f"b{i}", batch, derive, whole_rows=True)
    return oracle.rows_of_spark(A.read_credit_alerts(spark, state, contracts))


def test_alerts_of_the_sample_match_sql(spark, data_root, tmp_path):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        contracts, lines = active_contracts(read_contracts(spark, folder)), read_cost_lines(spark, folder)
        batches = [batch for _, batch in merge_jobs.arrival_batches(lines, [T(2024, 9, 1)])]
        found = merged(spark, str(tmp_path / name), contracts, batches)
        want = oracle.rows_of_sql(oracle.duck(folder), reference_sql("credit_alerts"))
        assert want and not oracle.diff(found, want)


def test_any_cut_gives_the_same_alerts_once(spark, tmp_path):
    # Made-up lines: few arrival instants, each with several lines, refunds and copies.
    rng = random.Random(8)
    rows = []
    for i in range(60):
        at = T(2024, 1, 1) + dt.timedelta(hours=i // 6)
        rows.append((i, f"t{i % 2}", T(2024, 1, 1), Decimal(rng.choice([-30, 5, 20, 45])), "s", at))
    rows += [(*r[:5], r[5] + dt.timedelta(hours=3)) for r in rows[:20:3]]
    rows.sort(key=lambda r: r[5])
    contracts = spark.createDataFrame(
        [(f"c{i}", "x", f"t{i % 2}", Decimal(100 * i), dt.date(2024, 1, 1), dt.date(2024, 12, 31), None, None) for i in range(4)],
        P.CONTRACT_SCHEMA,
    )

    def cut(places):
        bounds = [0, *places, len(rows)]
        return [spark.createDataFrame(rows[a:b], P.LINE_SCHEMA) for a, b in zip(bounds, bounds[1:])]

    once = merged(spark, str(tmp_path / "once"), contracts, cut([]))
    assert len(once) > 3
    # The second cut falls between lines of one instant; one batch comes again, as after a crash.
    batches = cut([20, 39])
    again = merged(spark, str(tmp_path / "parts"), contracts, [*batches[:2], batches[1], batches[2]])
    assert not oracle.diff(again, once)


def test_lines_without_arrival_time_or_amount_spend_nothing(spark, tmp_path):
    # Made-up lines: those of the first and last batch have no arrival time, one has no amount, and one tenant no contract.
    at = [T(2024, 1, 1, hour) for hour in range(4)]
    batches = [
        [(1, "t", at[0], Decimal(90), "s", None)],
        [(2, "t", at[0], Decimal(60), "s", at[1]), (3, "t", at[0], None, "s", at[1]), (4, "other", at[0], Decimal(9), "s", at[2])],
        [(5, "t", at[0], Decimal(50), "s", at[3]), (5, "t", at[0], Decimal(50), "s", at[3])],
        [(6, "t", at[0], Decimal(90), "s", None)],
    ]
    contracts = spark.createDataFrame([("c", "x", "t", Decimal(100), dt.date(2024, 1, 1), dt.date(2024, 12, 31), None, None)], P.CONTRACT_SCHEMA)
    merged(spark, str(tmp_path), contracts, [spark.createDataFrame(rows, P.LINE_SCHEMA) for rows in batches])
    found = A.read_credit_alerts(spark, str(tmp_path), contracts).collect()
    assert {(r["level"], r["reached_at"], r["consumed"]) for r in found} == {
        (50, at[1], Decimal(60)),
        (80, at[3], Decimal(110)),
        (100, at[3], Decimal(110)),
    }
