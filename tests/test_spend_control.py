"""Drawdown, overrun chances, fetch plans and spikes on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlens.functions.random_sums import chance_above
from creditlens.operators import contracts as ops_contracts
from creditlens.operators.drawdown import credit_drawdown
from creditlens.operators.fetching import usage_fetch_plan
from creditlens.operators.report import contract_statistics
from creditlens.operators.risk import overrun_probability
from creditlens.operators.spikes import spend_spikes
from creditlens.operators.usage import consumption_by_period, in_range
from creditlens.plans import defaults, report_jobs
from portfolio import CONTRACT_SCHEMA, LINE_SCHEMA, frames

D, T = dt.date, dt.datetime
RESPONSE_SCHEMA = (
    "response_id bigint, tenant_id string, granularity string, range_start timestamp, range_end timestamp, "
    "fetched_at timestamp, payload string"
)


def made_up_portfolio(seed):
    rng = random.Random(seed)
    contracts, lines = [], []
    for i in range(30):
        start = D(2023, 1, 1) + dt.timedelta(days=rng.randrange(500))
        end = start + dt.timedelta(days=rng.choice([-3, 0, 20, 200, 500]))
        credit = Decimal(rng.choice([0, 50, 400, 5000]))
        contracts.append((f"c{i:02d}", "x", f"t{rng.randrange(6)}", credit, start, end, rng.choice(["true", None, "no"]), T(2023, 1, 1)))
    for i in range(1500):
        when = T(2022, 12, 1) + dt.timedelta(hours=rng.randrange(24 * 900))
        amount = rng.choice([None, Decimal("0"), Decimal(rng.randrange(-4000, 9000)) / 100])
        lines.append((i, f"t{rng.randrange(7)}", when, amount, "s", when))
    return contracts, lines + lines[:100]


@pytest.mark.parametrize("seed", [1, 2])
def test_drawdown_equals_a_plain_loop(spark, seed):
    contract_rows, line_rows = made_up_portfolio(seed)
    contracts = ops_contracts.active_contracts(spark.createDataFrame(contract_rows, CONTRACT_SCHEMA))
    lines = spark.createDataFrame(line_rows, LINE_SCHEMA)
    covered = {r["contract_id"]: r["covered_end"] for r in ops_contracts.with_coverage(contracts).collect()}

    days = defaultdict(Decimal)
    for _, tenant, when, amount, *_ in set(line_rows):
        if amount is not None:
            days[when.date(), tenant] += amount
    charged = {row[0]: Decimal(0) for row in contract_rows if row[6] != "true"}
    covered_spend = Decimal(0)
    for (day, tenant), amount in sorted(days.items()):
        owners = sorted(
            (r[5], r[0], r[3])
            for r in contract_rows
            if r[0] in charged and r[2] == tenant and covered[r[0]] and r[4] <= day <= covered[r[0]]
        )
        covered_spend += amount if owners else 0
        for place, (_, contract, credit) in enumerate(owners, 1):
            share = amount if amount < 0 or place == len(owners) else min(amount, max(credit - charged[contract], 0))
            charged[contract] += share
            amount -= share
    found = {r["contract_id"]: r for r in credit_drawdown(contracts, lines).collect()}
    assert {i: r["charged"] for i, r in found.items()} == charged
    assert all(r["balance"] == r["credit"] - r["charged"] for r in found.values())
    assert sum(charged.values()) == covered_spend


def test_drawdown_without_overlap_is_consumption(spark, sf001):
    from pyspark.sql import functions as F

    contracts, lines = report_jobs._active(spark, sf001), report_jobs._lines(spark, sf001, None)
    shared = ops_contracts.shared_tenant_contracts(contracts)
    alone = contracts.join(shared, (F.col("contract_id") == F.col("contract_a")) | (F.col("contract_id") == F.col("contract_b")), "left_anti")
    consumed = consumption_by_period(alone, lines).groupBy("contract_id").agg(F.sum("consumed").alias("consumed"))
    both = report_jobs.credit_drawdown(spark, sf001).join(consumed, "contract_id").collect()
    assert both and all(r["charged"] == r["consumed"] for r in both)


def exact_chance(draws, level):
    sums = Counter({0: 1.0})
    for amounts, times in draws:
        for _ in range(times if amounts else 0):
            new = Counter()
            for (total, chance), amount in itertools.product(sums.items(), amounts):
                new[total + amount] += chance / len(amounts)
            sums = new
    return sum(chance for total, chance in sums.items() if total > level)


amounts = st.lists(st.integers(-50, 400), max_size=4)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(amounts, st.integers(0, 12)), max_size=4), st.integers(-500, 4000), st.booleans())
def test_chances_of_random_sums(draws, level, on_grid):
    from creditlens.functions import random_sums

    limit, random_sums.EXACT_SUMS = random_sums.EXACT_SUMS, 2 if on_grid else random_sums.EXACT_SUMS
    try:
        found = chance_above(draws, level)
    finally:
        random_sums.EXACT_SUMS = limit
    assert abs(found - exact_chance(draws, level)) <= (0.05 if on_grid else 1e-9)


def test_long_terms_stay_within_their_bounds():
    rng = random.Random(4)
    draws = [([rng.randrange(10**9) for _ in range(9)], 150) for _ in range(7)]
    mean = sum(times * sum(a) / len(a) for a, times in draws)
    assert abs(chance_above(draws, int(mean)) - 0.5) < 0.03
    assert chance_above(draws, sum(times * max(a) for a, times in draws)) == 0
    assert chance_above(draws, sum(times * min(a) for a, times in draws) - 1) == 1


def test_overrun_chances_of_a_known_portfolio(spark):
    contracts, lines = frames(spark)
    as_of = D(2023, 11, 15)
    found = {r["contract_id"]: r for r in overrun_probability(contracts, lines, as_of).collect()}
    assert set(found) == {"A", "C", "D"}  # B has ended
    before = {r["contract_id"]: r for r in contract_statistics(contracts, in_range(lines, end=as_of), as_of).collect()}
    assert all((r["balance"], r["forecast"]) == (before[i]["balance"], before[i]["forecast"]) for i, r in found.items())
    # A keeps more than its dearest future costs; C is overspent already; D spends nothing in its three days and has no credit.
    assert [found[i]["overrun_probability"] for i in "ACD"] == [0.0, 1.0, 0.0]


def test_overrun_chances_of_the_sample(spark, sf001):
    rows = report_jobs.overrun_probability(spark, sf001).collect()
    # Made up for the test: every contract once more without credit, as a sample may hold no overspent one.
    broke = report_jobs._active(spark, sf001).selectExpr("* except (credit)", "cast(0 as decimal(18,2)) as credit")
    rows += overrun_probability(broke, report_jobs._lines(spark, sf001, None), defaults.AS_OF).collect()
    assert rows and all(0 <= r["overrun_probability"] <= 1 for r in rows)
    safe = [r for r in rows if r["forecast"] > 0 and r["balance"] > 2 * r["forecast"]]
    lost = [r for r in rows if r["forecast"] > 0 and 2 * r["balance"] < r["forecast"]]
    assert safe and lost
    assert max(r["overrun_probability"] for r in safe) < 0.5 < min(r["overrun_probability"] for r in lost)


def test_saving_the_planned_ranges_empties_the_plan(spark, data_root):
    folder, as_of = f"{data_root}/odd", D(2025, 6, 15)
    plan = report_jobs.usage_fetch_plan(spark, folder, as_of).collect()
    assert plan
    midnight = dt.time()
    saved = [
        (
            -i,
            r["tenant_id"],
            r["granularity"],
            T.combine(r["first_day"], midnight),
            T.combine(r["last_day"] + dt.timedelta(days=r["granularity"] == "DAILY"), midnight),
            T.combine(r["last_day"] + dt.timedelta(days=1), midnight),
            json.dumps({"tenant_id": r["tenant_id"], "items": []}),
        )
        for i, r in enumerate(plan)
    ]
    contracts = report_jobs._active(spark, folder)
    responses = report_jobs.read_responses(spark, folder).union(spark.createDataFrame(saved, RESPONSE_SCHEMA))
    assert usage_fetch_plan(contracts, responses, as_of).count() == 0


def test_later_spend_changes_no_earlier_spike(spark, sf001):
    lines = report_jobs._lines(spark, sf001, None)
    whole = {tuple(r) for r in spend_spikes(lines, 1.5).collect()}
    cut = D(2025, 3, 20)
    earlier = {tuple(r) for r in spend_spikes(in_range(lines, end=cut), 1.5).collect()}
    assert earlier and earlier == {r for r in whole if r[1] < cut}
