"""Issued statements, quiet feeds and reports from saved answers, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import oracle
from creditlens.operators.feeds import silent_feeds
from creditlens.operators.report import credit_balance
from creditlens.operators.statements import monthly_statements
from creditlens.plans import report_writer, statement_jobs, storage
from creditlens.plans.reference import reference_sql
from portfolio import CONTRACT_SCHEMA, LINE_SCHEMA

D, T = dt.date, dt.datetime


def contract(name, tenant, start=D(2024, 1, 10), end=D(2024, 3, 20), credit=100, flag=None):
    return (name, "x", tenant, Decimal(credit), start, end, flag, T(2024, 1, 1))


def line(number, tenant, used, arrived, amount=1):
    return (number, tenant, used, None if amount is None else Decimal(amount), "s", arrived)


LINES = [
    line(1, "t", T(2024, 1, 20), T(2024, 1, 21), 10),
    line(1, "t", T(2024, 1, 20), T(2024, 3, 5), 10),  # a copy that arrives later
    line(2, "t", T(2024, 1, 31, 23), T(2024, 2, 1), 5),  # arrives at the very midnight of issue
    line(3, "t", T(2024, 2, 2), T(2024, 2, 3), -2),
    line(4, "t", T(2024, 2, 2), T(2024, 6, 9), 7),  # after the covered days
    line(5, "t", T(2024, 1, 2), T(2024, 1, 2), 50),  # before the contract
    line(6, "t", T(2024, 2, 2), T(2024, 2, 3), None),
]


def test_a_line_is_on_the_first_statement_after_it_arrived(spark):
    contracts = spark.createDataFrame([contract("c", "t")], CONTRACT_SCHEMA)
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    rows = [tuple(r)[1:] for r in monthly_statements(contracts, lines, D(2024, 12, 1)).orderBy("month").collect()]
    assert rows == [
        (D(2024, 1, 1), 100, 10, 0, 90),
        (D(2024, 2, 1), 90, -2, 5, 87),
        (D(2024, 3, 1), 87, 0, 0, 87),
        (D(2024, 6, 1), 87, 0, 7, 80),
    ]
    assert credit_balance(contracts, lines).first()["balance"] == rows[-1][-1]


def test_issued_statements_stay_as_they_are(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    later = str(tmp_path / "later")
    for folder, credit, lines in ((tables, 100, LINES[:3]), (later, 999, LINES)):
        spark.createDataFrame([contract("c", "t", credit=credit)], CONTRACT_SCHEMA).write.parquet(f"{folder}/credit_contracts.parquet")
        spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{folder}/cost_lines.parquet")
    first = statement_jobs.monthly_statements(spark, tables, D(2024, 1, 1), out).collect()
    assert [r["closing_balance"] for r in first] == [90]
    # The credit has changed since; only months not yet issued show it.
    both = statement_jobs.monthly_statements(spark, later, D(2024, 2, 1), out).orderBy("month").collect()
    assert both[:1] == first and len(both) == 2 and both[1]["opening_balance"] == 989
    assert statement_jobs.monthly_statements(spark, later, D(2024, 2, 1), out).count() == 2
    assert statement_jobs.monthly_statements(spark, later, D(2024, 1, 1), out).collect() == first


def test_a_feed_is_silent_when_it_waits_longer_than_before(spark):
    as_of, whole_year = D(2024, 6, 1), {"start": D(2024, 1, 1), "end": D(2024, 12, 31)}
    names = ["steady", "late", "once", "never", None]
    contracts = [contract(f"c{i}", name, **whole_year) for i, name in enumerate(names)]
    contracts.append(contract("over", "late", D(2024, 1, 1), D(2024, 5, 31)))
    arrivals = {"steady": [D(2024, 5, 1), D(2024, 5, 10), D(2024, 5, 23)], "once": [D(2024, 5, 31)]}
    # The long wait in winter is out of sight.
    arrivals["late"] = [D(2023, 12, 1), D(2024, 2, 20), D(2024, 4, 28), D(2024, 5, 1), D(2024, 5, 4), D(2024, 6, 1)]
    lines = [line(i, t, T(2024, 1, 1), T.combine(day, dt.time(9)), None) for i, (t, day) in enumerate((t, d) for t in arrivals for d in arrivals[t])]
    frames = spark.createDataFrame(contracts, CONTRACT_SCHEMA), spark.createDataFrame(lines + lines, LINE_SCHEMA)
    found = {r["contract_id"]: tuple(r)[2:] for r in silent_feeds(*frames, as_of, 30).collect()}
    assert found == {"c1": (D(2024, 5, 4), 28, 3), "c3": (None, None, None), "c4": (None, None, None)}
    # Within 90 days the wait from February to April counts, and explains this one.
    assert set(r["contract_id"] for r in silent_feeds(*frames, as_of, 90).collect()) == {"c3", "c4"}


def test_a_report_from_saved_answers_writes_its_side_tables(spark, data_root, tmp_path):
    # A date whose lookback the saved answers cover.
    tables, out, as_of = os.path.join(data_root, "sf0.1"), str(tmp_path), D(2023, 12, 10)
    found = oracle.rows_of_spark(report_writer.response_credit_report(spark, tables, as_of, out))
    want = oracle.rows_of_sql(oracle.duck(tables), reference_sql("response_credit_report", as_of=as_of))
    assert not oracle.diff(found, want), oracle.diff(found, want)
    report = report_writer.read_report(spark, out, as_of)
    assert report.monthly_consumption.count() > 0 and report.forecast_detail.count() > 0
    for name, column in (("quarantine", "reason"), ("payload_quarantine", "response_id")):
        rows = spark.read.parquet(storage.latest_run(spark, f"{out}/{name}"))
        assert rows.count() > 0 and rows.filter(rows[column].isNull()).count() == 0
