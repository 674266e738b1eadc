"""Derived jobs against brute-force versions on made-up and sample data."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

import oracle
import portfolio as P
from creditlens.operators import contracts as C
from creditlens.operators import forecast as FC
from creditlens.operators import history as H
from creditlens.operators import report as R
from creditlens.operators import usage as U
from creditlens.plans import report_jobs
from creditlens.sources.tables import read_contracts, read_cost_lines

D = dt.date


def test_shared_tenant_pairs_match_all_pairs(spark):
    # Made-up register: many contracts over few tenants, some overlapping.
    rng = random.Random(3)
    rows = []
    for i in range(300):
        s = D(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))
        e = s + dt.timedelta(days=rng.randrange(-20, 500))
        rows.append((f"k{i:04d}", "n", f"t{rng.randrange(12)}", Decimal("1.00"), s, e, None, None))
    contracts = spark.createDataFrame(rows, P.CONTRACT_SCHEMA)
    got = sorted(tuple(r) for r in C.shared_tenant_contracts(contracts).collect())
    cov = {r.contract_id: (r.tenant_id, r.start_date, r.covered_end) for r in C.with_coverage(contracts).collect()}
    want = []
    ids = sorted(cov)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            ta, sa, ea = cov[a]
            tb, sb, eb = cov[b]
            if ta == tb and ea is not None and eb is not None and sa <= eb and sb <= ea:
                want.append((a, b, ta, max(sa, sb), min(ea, eb)))
    assert got == sorted(want)
    assert len(got) > 0


def test_history_equals_statistics_recomputed_per_month(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    active = C.active_contracts(read_contracts(spark, path))
    lines = read_cost_lines(spark, path)
    first, last = D(2024, 11, 1), D(2025, 2, 1)
    hist = {(r[0], r[1]): tuple(r[2:]) for r in oracle.rows_of_spark(H.statistics_history(active, lines, first, last))}
    for as_of in (D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1)):
        before = lines.filter(F.col("usage_ts") < F.lit(as_of).cast("timestamp"))
        for r in oracle.rows_of_spark(R.contract_statistics(active, before, as_of)):
            assert hist[(r[0], as_of)] == tuple(r[1:])


def test_backtest_actual_is_spend_from_as_of_to_end(spark):
    contracts, lines = P.frames(spark)
    active = C.active_contracts(contracts)
    rows = {(r.contract_id, r.as_of): r for r in H.forecast_backtest(active, lines, D(2023, 1, 1), D(2023, 12, 1), D(2023, 11, 16)).collect()}
    # Only B (ended 2023-03-10) ended before the data end; A and D end later.
    assert {k[0] for k in rows} == {"B"}
    # From 2023-02-01 through 2023-03-10: 700; from 2023-03-01: nothing.
    assert rows[("B", D(2023, 2, 1))].actual == 700.0
    assert rows[("B", D(2023, 3, 1))].actual == 0.0
    assert rows[("B", D(2023, 1, 1))].actual == 750.0


def test_credit_exhaustion_and_restatement(spark):
    contracts, lines = P.frames(spark)
    active = C.active_contracts(contracts)
    got = {r.contract_id: (r.exhausted_on, r.days_before_end) for r in U.credit_exhaustion_date(active, lines).collect()}
    # B: 700 on 2023-02-01 then 400 on 2023-03-20 reaches 1000.
    assert got["B"] == (D(2023, 3, 20), -10)
    assert got["A"] == (None, None) and got["D"] == (None, None)
    cut = U.late_usage_restatement(active, lines, dt.datetime(2023, 9, 10)).collect()
    changed = {(r.contract_id, r.time_usage_started.date()): (r.amount_at_cutoff, r.amount_now) for r in cut}
    assert changed[("A", D(2023, 9, 1))] == (Decimal("170"), Decimal("370"))
    assert changed[("A", D(2023, 10, 1))] == (None, Decimal("80"))


def test_alternative_forecast_methods(spark):
    contracts, lines = P.frames(spark)
    active = C.active_contracts(contracts)
    rows = {(r.contract_id, r.method): r for r in FC.alternative_forecast(active, lines, P.AS_OF).collect()}
    assert rows[("A", "weekday_means")].forecast == 2850.0
    # The 30 days before 2023-11-15 are Oct 16 .. Nov 14: only 300 (Nov 1); 78 days left.
    a = rows[("A", "mean_30d")]
    assert a.horizon_days == 78 and abs(a.forecast - 300 / 30 * 78) < 1e-9
    # The 90-day window (Aug 17 .. Nov 14) also holds Aug 31 and Sep to Oct: 1250.
    assert abs(rows[("A", "mean_90d")].forecast - 1250 / 90 * 78) < 1e-9
    assert rows[("B", "mean_30d")].forecast == 0.0
    assert {m for _, m in rows} == {"mean_30d", "trend_30d", "mean_90d", "trend_90d", "weekday_means"}


def test_forecast_accuracy_summarises_backtest(spark):
    contracts, lines = P.frames(spark)
    active = C.active_contracts(contracts)
    backtest = H.forecast_backtest(active, lines, D(2023, 1, 1), D(2023, 12, 1), D(2023, 11, 16))
    rows = {r.contract_id: r for r in H.forecast_accuracy(backtest).collect()}
    bt = [r for r in backtest.collect() if r.contract_id == "B"]
    errors = [r.actual - r.forecast for r in bt]
    assert rows["B"].months == len(bt)
    assert abs(rows["B"].mean_abs_error - sum(abs(e) for e in errors) / len(errors)) < 1e-9
    assert abs(rows["B"].bias - sum(errors) / len(errors)) < 1e-9


def test_method_backtest_equals_forecasts_recomputed_per_month(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    active = C.active_contracts(read_contracts(spark, path))
    lines = read_cost_lines(spark, path)
    first, last, data_end = D(2024, 2, 1), D(2024, 4, 1), D(2025, 12, 31)
    rows = H.forecast_method_backtest(active, lines, first, last, data_end).collect()
    assert {r.method for r in rows} == {"weekday_means", "mean_30d", "trend_30d", "mean_90d", "trend_90d"}
    for as_of in (D(2024, 2, 1), D(2024, 4, 1)):
        before = lines.filter(F.col("usage_ts") < F.lit(as_of).cast("timestamp"))
        want = {(r.contract_id, r.method): r.forecast for r in FC.alternative_forecast(active, before, as_of).collect()}
        got = {(r.contract_id, r.method): r.forecast for r in rows if r.as_of == as_of}
        assert got and all(want[k] == v for k, v in got.items())
        for r in rows:
            if r.as_of == as_of:
                assert r.error == r.actual - r.forecast


def test_projected_exhaustion_matches_day_by_day_running_sum(spark):
    # Made-up contracts and lines: steady, alternating, sign-changing and
    # missing history, a tie on the last day, expiry and a null credit.
    as_of = D(2023, 11, 15)  # Wednesday; lookback [2023-09-01, 2023-11-01)
    stamp = dt.datetime(2023, 12, 1)
    contracts = [
        ("X1", "Steady", "t1", Decimal("1000.00"), D(2023, 9, 1), D(2024, 6, 30), "false", stamp),
        ("X2", "Tie on the end", "t1", Decimal("1000.00"), D(2023, 9, 1), D(2023, 12, 23), "false", stamp),
        ("X3", "One day short", "t1", Decimal("1000.00"), D(2023, 9, 1), D(2023, 12, 22), "false", stamp),
        ("X4", "Spent", "t1", Decimal("100.00"), D(2023, 9, 1), D(2024, 6, 30), "false", stamp),
        ("X5", "Zero week", "t2", Decimal("30.00"), D(2023, 11, 1), D(2024, 6, 30), "false", stamp),
        ("X6", "Signs", "t3", Decimal("250.00"), D(2023, 11, 1), D(2024, 3, 31), "false", stamp),
        ("X7", "No history", "t4", Decimal("10.00"), D(2023, 1, 1), D(2024, 6, 30), "false", stamp),
        ("X8", "Expired", "t1", Decimal("5000.00"), D(2023, 1, 1), D(2023, 10, 31), "false", stamp),
        ("X9", "No credit", "t1", None, D(2023, 9, 1), D(2024, 6, 30), "false", stamp),
    ]
    raw = []
    day = D(2023, 9, 1)
    while day < D(2023, 11, 1):
        ts = dt.datetime(day.year, day.month, day.day, 12)
        raw.append(("t1", ts, "10"))
        weekday = day.isoweekday() % 7 + 1  # Sunday = 1
        if weekday == 2:
            raw.append(("t2", ts, "50"))
        if weekday == 3:
            raw.append(("t2", ts, "-50"))
        raw.append(("t3", ts, {1: "-40", 2: "95", 4: "-5"}.get(weekday, "1.5")))
        day += dt.timedelta(days=1)
    lines = [
        (i + 1, t, ts, Decimal(a), "compute", ts + dt.timedelta(hours=1)) for i, (t, ts, a) in enumerate(raw)
    ]
    cdf = spark.createDataFrame(contracts, P.CONTRACT_SCHEMA)
    ldf = spark.createDataFrame(lines, P.LINE_SCHEMA)
    got = {r.contract_id: r for r in R.projected_exhaustion(cdf, R.report_parts(cdf, ldf, as_of), as_of).collect()}

    means = {}
    for r in FC.forecast_detail(cdf, ldf, as_of).collect():
        means.setdefault(r.contract_id, {})[r.weekday_no] = r.mean_amount
    balance = {r.contract_id: r.balance for r in R.credit_balance(cdf, ldf).collect()}
    for cid, _, _, _, _, end, _, _ in contracts:
        b = balance[cid]
        status, when = None, None
        if b is not None:
            status = "exhausted" if b <= 0 else "lasts"
            total, d = 0.0, as_of
            while b > 0 and d <= end:
                total += means.get(cid, {}).get(d.isoweekday() % 7 + 1, 0.0)
                if total >= b:
                    status, when = "runs_out", d
                    break
                d += dt.timedelta(days=1)
        assert (got[cid].status, got[cid].exhaustion_date) == (status, when), cid
        assert got[cid].days_early == ((end - when).days if when else None)

    # 61 days of 10 consumed leave 390; 10 a day from Nov 15 reach it on day 39.
    assert got["X1"].exhaustion_date == D(2023, 12, 23) and got["X2"].days_early == 0
    assert got["X3"].status == "lasts" and got["X4"].status == "exhausted"
    # The weekly total is zero, but the first Monday alone covers the 30 left.
    assert got["X5"].exhaustion_date == D(2023, 11, 20)
    assert got["X7"].status == "lasts" and got["X8"].status == "lasts" and got["X9"].status is None


def test_credit_spent_after_the_report_date_is_not_exhausted(spark, tmp_path):
    # Made-up rows: 10 a day; the last credit goes after the report date.
    folder, as_of = str(tmp_path), D(2023, 11, 15)
    contract = ("Y", "Late", "t", Decimal("900.00"), D(2023, 9, 1), D(2024, 6, 30), None, dt.datetime(2023, 9, 1))
    start = dt.datetime(2023, 9, 1, 12)
    days = [start + dt.timedelta(days=i) for i in range(120)]
    lines = [(i, "t", day, Decimal(10), "s", day) for i, day in enumerate(days)]
    spark.createDataFrame([contract], P.CONTRACT_SCHEMA).write.parquet(f"{folder}/credit_contracts.parquet")
    spark.createDataFrame(lines, P.LINE_SCHEMA).write.parquet(f"{folder}/cost_lines.parquet")
    row = report_jobs.projected_exhaustion_date(spark, folder, as_of).first()
    # 75 days are spent; 150 last for 15 more days from the 15th on.
    assert (row["status"], row["balance"], row["exhaustion_date"]) == ("runs_out", 150.0, D(2023, 11, 29))


def test_buckets_between_full_hours_are_compared_with_lines(spark):
    from creditlens.operators.responses import response_reconciliation

    # Made-up buckets: one of 90 minutes that agrees, one that does not, one without length.
    t = dt.datetime
    lines = [(i, "t", t(2024, 1, 1, 23, 15) + dt.timedelta(minutes=30 * i), Decimal(1), "s", t(2024, 1, 2)) for i in range(6)]
    buckets = [
        ("t", "HOURLY", t(2024, 1, 1, 23, 10), t(2024, 1, 2, 0, 40), Decimal(3)),
        ("t", "HOURLY", t(2024, 1, 1, 23, 30), t(2024, 1, 2, 0, 15), Decimal(5)),
        ("t", "HOURLY", t(2024, 1, 1, 23, 0), t(2024, 1, 1, 23, 0), Decimal(7)),
    ]
    schema = "tenant_id string, granularity string, time_usage_started timestamp, time_usage_ended timestamp, computed_amount decimal(38,6)"
    found = response_reconciliation(spark.createDataFrame(buckets, schema), spark.createDataFrame(lines, P.LINE_SCHEMA)).collect()
    assert {(r["time_usage_started"], r["line_amount"], r["difference"]) for r in found} == {
        (t(2024, 1, 1, 23, 30), Decimal(1), Decimal(4)),
        (t(2024, 1, 1, 23, 0), None, Decimal(7)),
    }
