"""Cost lines are shuffled once, by values that the jobs group on, and kept in the order of their tenants."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens import session
from creditlens.operators import history, responses, spikes
from creditlens.operators.usage import MONEY, distinct_lines, distinct_side_by_side, monthly_consumption
from creditlens.plans import merge_jobs
from creditlens.sources.tables import read_cost_lines
from creditlens.streaming import cost_lines, credit_alerts

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def lines(spark):
    # Made up for the test: tenants take turns, and every tenth line arrives twice.
    rows = [
        (i, f"tenant-{i * 7 % 40:03d}", dt.datetime(2024, 1 + i % 5, 1 + i % 27, 12), Decimal(i), "compute", dt.datetime(2024, 6, 1))
        for i in range(1000)
    ]
    schema = "line_id long, tenant_id string, usage_ts timestamp, amount decimal(18,6), service string, ingested_at timestamp"
    return spark.createDataFrame(rows + rows[::10], schema)


@pytest.fixture(scope="module")
def contracts(spark):
    row = ("c", "client", "tenant-007", Decimal(500), dt.date(2024, 1, 1), dt.date(2024, 4, 30))
    return spark.createDataFrame([row], "contract_id string, client string, tenant_id string, credit decimal(18,2), start_date date, end_date date")


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["backtest", "accuracy", "methods", "statistics", "spikes", "buckets"])
def test_copies_are_dropped_where_lines_are_summed(spark, lines, contracts, job):
    saved = "tenant_id string, granularity string, time_usage_started timestamp, time_usage_ended timestamp, computed_amount decimal(38,6)"
    end = dt.date(2024, 6, 1)
    frame = {
        "backtest": lambda: history.forecast_backtest(contracts, lines, FIRST, LAST, end),
        "accuracy": lambda: history.forecast_accuracy(history.forecast_backtest(contracts, lines, FIRST, LAST, end)),
        "methods": lambda: history.forecast_method_backtest(contracts, lines, FIRST, LAST, end),
        "statistics": lambda: history.statistics_history(contracts, lines, FIRST, LAST),
        "spikes": lambda: spikes.spend_spikes(lines),
        "buckets": lambda: responses.response_reconciliation(spark.createDataFrame([], saved), lines),
    }[job]()
    shuffles = re.findall(r"Exchange \w+partitioning\(([^)]*)\)", _plan(frame))
    assert shuffles and not [keys for keys in shuffles if "line_id" in keys]


@pytest.mark.parametrize("whole_rows", [False, True])
def test_lines_of_a_tenant_travel_side_by_side(lines, whole_rows):
    columns = lines.columns if whole_rows else ["line_id", "tenant_id", "amount"]
    dated = lines.selectExpr(*columns, "to_date(usage_ts) as usage_date", "hash(tenant_id) as share")
    once = distinct_side_by_side(dated, "usage_date", "share")
    before_shuffle = _plan(once).split("Exchange hashpartitioning(usage_date", 1)[1]
    assert re.search(r"Sort \[share", before_shuffle)
    assert once.columns == dated.columns
    assert sorted(once.collect()) == sorted(distinct_lines(dated).collect())


def test_buckets_of_every_length_meet_the_lines_in_one_shuffle(spark, lines):
    # Made up for the test: long buckets with usage on a later day only, with none, and with null amounts only.
    t = dt.datetime
    buckets = [
        ("tenant-007", "DAILY", t(2024, 2, 2), t(2024, 2, 3), Decimal(5)),
        ("tenant-007", "MONTHLY", t(2024, 2, 1), t(2024, 3, 1), Decimal(7)),
        ("tenant-007", "HOURLY", t(2024, 2, 2, 12), t(2024, 2, 2, 13), Decimal(2)),
        ("nobody", "MONTHLY", t(2024, 2, 1), t(2024, 3, 1), Decimal(3)),
        ("unpriced", "MONTHLY", t(2024, 2, 1), t(2024, 3, 1), Decimal(4)),
        ("unpriced", "DAILY", t(2024, 2, 1), t(2024, 2, 2), None),
    ]
    saved = "tenant_id string, granularity string, time_usage_started timestamp, time_usage_ended timestamp, computed_amount decimal(38,6)"
    unpriced = lines.filter("line_id = 1").selectExpr(
        "-line_id as line_id", "'unpriced' as tenant_id", "timestamp'2024-02-09' as usage_ts", "cast(null as decimal(18,6)) as amount", "service", "ingested_at"
    )
    known = lines.unionByName(unpriced)
    found = responses.response_reconciliation(spark.createDataFrame(buckets, saved), known)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", _plan(found)))
    assert sorted(keys for keys in shuffles if "day" in keys) == ["tenant, day", "tenant_id, day"]

    def spent(start, end):
        inside = lines.filter(f"tenant_id = 'tenant-007' and usage_ts >= '{start}' and usage_ts < '{end}'").dropDuplicates(["line_id"])
        return inside.selectExpr(f"cast(sum(amount) as {MONEY})").first()[0]

    month = spent("2024-02-01", "2024-03-01")
    day = spent("2024-02-02", "2024-02-03")
    assert month is not None
    assert {(r["tenant_id"], r["granularity"], r["line_amount"]) for r in found.collect()} == {
        ("tenant-007", "DAILY", day),
        ("tenant-007", "MONTHLY", month),
        ("tenant-007", "HOURLY", day),
        ("nobody", "MONTHLY", None),
        ("unpriced", "MONTHLY", None),
    }


def test_lines_per_month_are_counted_from_file_footers(spark, lines, tmp_path):
    state, plans = str(tmp_path / "ledger"), []

    def derive(new):
        counts = cost_lines._lines_per_month(new)
        plans.append(_plan(counts))
        return counts

    readers = spark.conf.get("spark.sql.sources.useV1SourceList")
    undated = lines.filter("line_id = 7").selectExpr("-line_id as line_id", "tenant_id", "cast(null as timestamp) as usage_ts", "amount", "service", "ingested_at")
    for batch, holds_new in ((lines.filter("line_id < 0"), False), (lines.filter("line_id < 600"), True), (lines, True), (undated, True), (lines, False)):
        assert merge_jobs.merge_batch(spark, state, "b", batch, derive, whole_rows=True, only_counts=True) == holds_new
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == readers
    assert len(plans) == 3 and all("PushedAggregation: [COUNT(*)]" in plan for plan in plans)
    found = merge_jobs.ledger_deltas(spark, state).groupBy("usage_month").agg(F.sum("n_lines")).collect()
    assert {(month and month.month, n) for month, n in found} == {(None, 1), *((month, 200) for month in range(1, 6))}


def _assert_in_tenant_order(spark, folder: str) -> None:
    files = spark.read.option("recursiveFileLookup", "true").parquet(folder).inputFiles()
    assert files
    for file in files:
        tenants = [row[0] for row in spark.read.parquet(file).select("tenant_id").coalesce(1).collect()]
        assert tenants == sorted(tenants)


@pytest.mark.parametrize("whole_rows", [False, True])
def test_the_ledger_keeps_the_lines_of_a_tenant_together(spark, lines, tmp_path, whole_rows):
    state = str(tmp_path / "ledger")
    early = lines.filter("line_id < 600")
    assert merge_jobs.merge_batch(spark, state, "a", early, merge_jobs.tenant_day_delta, whole_rows)
    assert merge_jobs.merge_batch(spark, state, "b", lines, merge_jobs.tenant_day_delta, whole_rows)
    assert not merge_jobs.merge_batch(spark, state, "c", early, merge_jobs.tenant_day_delta, whole_rows)
    assert merge_jobs.ledger_lines(spark, state).count() == 1000
    _assert_in_tenant_order(spark, f"{state}/since=start/lines")


def test_the_clean_table_keeps_the_lines_of_a_tenant_together(spark, lines, tmp_path):
    merge_jobs.write_clean_lines(lines, str(tmp_path / "clean"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1000
    _assert_in_tenant_order(spark, str(tmp_path / "clean"))


def test_alerts_join_lines_with_contracts_once(spark, lines, contracts, tmp_path):
    sink = str(tmp_path / "alerts")
    derive = credit_alerts._contribution(contracts, sink, (50, 100))
    new = lines.dropDuplicates(["line_id"]).selectExpr("*", "to_date(usage_ts) as usage_date")
    new = new.withColumn("ingested_at", F.timestamp_seconds("line_id"))
    sums = derive(new)
    assert "usage_ts" not in _plan(sums)
    sums.collect()
    plan = _plan(sums).split("Initial Plan")[0]
    # Once for the sums of the contracts, and once for the running sums within hours and over them.
    assert plan.count("FileScan parquet") == 2 and "ReusedExchange" in plan
    spent = spark.read.parquet(f"{sink}/arrivals").selectExpr(f"cast(sum(amount) as {MONEY})").first()[0]
    expected = new.filter("tenant_id = 'tenant-007' and usage_date <= '2024-04-30'").selectExpr(f"cast(sum(amount) as {MONEY})").first()[0]
    assert spent == expected


def test_shuffles_of_a_large_table_get_more_partitions(spark, lines, tmp_path, monkeypatch):
    lines.write.parquet(str(tmp_path / "cost_lines.parquet"))
    size = session.input_bytes(spark, str(tmp_path / "cost_lines.parquet"))
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", size // 100)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        plan = _plan(history.usage_days(read_cost_lines(spark, str(tmp_path))))
        counts = {int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan)}
        assert counts and min(counts) >= 100
    finally:
        spark.conf.unset(setting)


def test_replays_do_not_shuffle_tenant_ids(spark, lines, contracts):
    days = history.usage_days(lines)
    assert dict(days.dtypes)["tenant_id"] == "binary"
    rows = history.forecast_backtest(contracts, lines, FIRST, LAST, dt.date(2024, 6, 1)).collect()
    known = lines.filter("tenant_id = 'tenant-007' and usage_ts < '2024-05-01'").dropDuplicates(["line_id"])
    assert {r["as_of"]: r["actual"] for r in rows}[FIRST] == float(known.selectExpr("sum(amount)").first()[0])


def test_every_forecast_method_finds_its_tenant_by_digest(lines, contracts):
    rows = history.forecast_method_backtest(contracts, lines, FIRST, LAST, dt.date(2024, 6, 1))
    assert "md5" in _plan(rows)
    # The tenant spent in February only: within 90 days and the two-month lookback of April, not within 30 days.
    april = {r["method"]: r["forecast"] for r in rows.collect() if r["as_of"] == dt.date(2024, 4, 1)}
    assert april["mean_90d"] > 0 and april["weekday_means"] > 0 and april["mean_30d"] == 0


def test_sums_of_a_tenant_stay_where_they_are_to_meet_a_large_register(spark, lines):
    # Made up for the test: terms that begin or end inside a month, share a tenant, are reversed or go on for long.
    terms = [
        ("a", "tenant-007", dt.date(2024, 1, 15), dt.date(2024, 3, 10)),
        ("b", "tenant-007", dt.date(2024, 3, 31), dt.date(2031, 1, 1)),
        ("c", "tenant-014", dt.date(2023, 2, 10), dt.date(2024, 2, 9)),
        ("d", "tenant-021", dt.date(2024, 4, 1), dt.date(2024, 2, 1)),
    ]
    register = spark.createDataFrame(terms, "contract_id string, tenant_id string, start_date date, end_date date")
    new = lines.dropDuplicates(["line_id"]).selectExpr("*", "to_date(usage_ts) as usage_date", "trunc(usage_ts, 'month') as usage_month")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = merge_jobs.contract_month_delta(register)(new)
        shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", _plan(sums)))
        got = sorted(tuple(row) for row in sums.selectExpr("contract_id", "cast(month as timestamp)", "amount").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "tenant_id, month" in shuffles and "tenant_id" not in shuffles
    whole = monthly_consumption(register, lines).select("contract_id", "time_usage_started", "computed_amount")
    assert got and got == sorted(tuple(row) for row in whole.collect())
