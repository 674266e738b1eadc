"""Batch merges and streams: same totals as one pass, copies never double."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import oracle
import portfolio as P
from creditlens.operators import contracts as C
from creditlens.operators import report as R
from creditlens.operators import usage as U
from creditlens.plans import merge_jobs as M
from creditlens.streaming import cost_lines as S

T = dt.datetime


def made_up_lines(spark):
    # Made-up lines: a copy in a later batch, a late line, a null amount.
    rows = [
        (1, "t1", T(2024, 1, 1, 10), Decimal("1.5"), "compute", T(2024, 1, 1, 11)),
        (2, "t1", T(2024, 1, 1, 12), None, "compute", T(2024, 1, 1, 13)),
        (3, "t2", T(2024, 1, 2, 0), Decimal("2.25"), None, T(2024, 1, 2, 1)),
        (4, "t1", T(2024, 1, 1, 23), Decimal("-0.5"), "backup", T(2024, 3, 20)),  # 79 days late
        (1, "t1", T(2024, 1, 1, 10), Decimal("1.5"), "compute", T(2024, 1, 1, 11)),
        (5, "t3", T(2024, 2, 1, 0), None, "network", T(2024, 2, 1, 1)),
        (6, "t2", T(2024, 2, 1, 0), Decimal("4"), "network", T(2024, 2, 1, 0)),
    ]
    return spark.createDataFrame(rows, P.LINE_SCHEMA)


def copy_in_later_batch(spark):
    # The same line 1 re-sent in a later arrival batch.
    return spark.createDataFrame(
        [(1, "t1", T(2024, 1, 1, 10), Decimal("1.5"), "compute", T(2024, 2, 15))], P.LINE_SCHEMA
    )


def test_daily_merge_equals_one_pass_and_is_idempotent(spark, tmp_path):
    lines = made_up_lines(spark).unionByName(copy_in_later_batch(spark))
    state = str(tmp_path / "ledger")
    for batch, part in M.arrival_batches(lines, [T(2024, 1, 2), T(2024, 2, 10)]):
        assert M.merge_batch(spark, state, batch, part, M.tenant_day_delta)
    first = oracle.rows_of_spark(M.current_daily_totals(spark, state))
    # Reprocessing every batch leaves the totals as they were.
    for batch, part in M.arrival_batches(lines, [T(2024, 1, 2), T(2024, 2, 10)]):
        assert not M.merge_batch(spark, state, batch, part, M.tenant_day_delta)
    assert oracle.rows_of_spark(M.current_daily_totals(spark, state)) == first
    one_pass = oracle.rows_of_spark(U.usage_summary(lines, None, None, "DAILY"))
    assert not oracle.diff(first, one_pass)
    # Folding the ledger changes nothing for readers, and a later batch still adds on top.
    assert M.compact_ledger(spark, state, ["tenant_id", "usage_date"]) == 3
    assert not oracle.diff(oracle.rows_of_spark(M.current_daily_totals(spark, state)), one_pass)
    extra = spark.createDataFrame(
        [(99, "t9", T(2024, 3, 1), Decimal("3"), None, T(2024, 3, 2))], P.LINE_SCHEMA
    )
    assert M.merge_batch(spark, state, "b99999", extra, M.tenant_day_delta)
    assert not oracle.diff(
        oracle.rows_of_spark(M.current_daily_totals(spark, state)),
        oracle.rows_of_spark(U.usage_summary(lines.unionByName(extra), None, None, "DAILY")),
    )
    by_key = {(r[0], r[1]): r[3] for r in first}
    assert by_key[("t1", T(2024, 1, 1))] == Decimal("1.0")
    assert by_key[("t3", T(2024, 2, 1))] is None


def test_monthly_merge_equals_one_pass(spark, tmp_path):
    contracts, lines = P.frames(spark)
    active = C.active_contracts(contracts)
    state = str(tmp_path / "ledger")
    derive = M.contract_month_delta(active)
    for batch, part in M.arrival_batches(lines, [T(2023, 3, 1), T(2023, 9, 5), T(2023, 10, 10)]):
        M.merge_batch(spark, state, batch, part, derive)
    got = oracle.rows_of_spark(M.current_monthly_consumption(spark, state))
    assert not oracle.diff(got, oracle.rows_of_spark(U.monthly_consumption(active, lines)))


def _land(spark, df, landing: str, name: str) -> None:
    stage = f"{landing}-stage-{uuid.uuid4().hex[:6]}"
    df.coalesce(1).write.parquet(stage)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(stage)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for st in fs.listStatus(src):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}.parquet"))


def test_streams_survive_restart_and_drop_copies(spark, tmp_path):
    lines = made_up_lines(spark)
    early = lines.filter("ingested_at < '2024-01-02'")
    later = lines.filter("ingested_at >= '2024-01-02'").unionByName(copy_in_later_batch(spark))
    landing = str(tmp_path / "landing")
    clean, daily = str(tmp_path / "clean"), str(tmp_path / "daily")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    contracts = spark.createDataFrame(
        [("K", "Kay", "t1", Decimal("10.00"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), None, None)],
        P.CONTRACT_SCHEMA,
    )
    cons, ck3 = str(tmp_path / "cons"), str(tmp_path / "ck3")

    def run_all():
        for q in (
            S.start_clean_line_stream(spark, landing, clean, ck1, available_now=True),
            S.start_daily_usage_stream(spark, landing, daily, ck2, available_now=True),
            S.start_contract_consumption_stream(spark, landing, contracts, cons, ck3, available_now=True),
        ):
            q.awaitTermination()

    _land(spark, early, landing, "part-0")
    run_all()
    # Fold what is there so far; later epochs must still win over the snapshot.
    assert S.compact_daily_usage(spark, daily) is not None
    assert S.compact_contract_consumption(spark, cons) is not None
    _land(spark, later, landing, "part-1")
    run_all()
    run_all()  # a restart with nothing new changes nothing
    all_lines = lines.unionByName(copy_in_later_batch(spark))
    got = oracle.rows_of_spark(S.read_clean_lines(spark, clean))
    assert not oracle.diff(got, oracle.rows_of_spark(U.distinct_lines(all_lines)))
    got = oracle.rows_of_spark(S.read_daily_usage(spark, daily))
    assert not oracle.diff(got, oracle.rows_of_spark(U.usage_summary(all_lines, None, None, "DAILY")))
    got = oracle.rows_of_spark(S.read_contract_consumption(spark, cons, contracts))
    assert got == [("K", 10.0, 1.0, 9.0)]
    assert got == [tuple(r) for r in R.credit_balance(contracts, all_lines).collect()]
    # A second compaction covers every epoch; reads give the same rows.
    S.compact_daily_usage(spark, daily)
    got = oracle.rows_of_spark(S.read_daily_usage(spark, daily))
    assert not oracle.diff(got, oracle.rows_of_spark(U.usage_summary(all_lines, None, None, "DAILY")))


def test_merges_continue_with_new_lines(spark, tmp_path):
    """Lines that arrive after a merge count on the next one, whatever the cut points."""
    lines = made_up_lines(spark)
    state = str(tmp_path / "ledger")

    def merge(arrived, cuts):
        for batch, part in M.arrival_batches(arrived, cuts):
            M.merge_batch(spark, state, batch, part, M.tenant_day_delta)
        want = oracle.rows_of_spark(U.usage_summary(arrived, None, None, "DAILY"))
        assert not oracle.diff(oracle.rows_of_spark(M.current_daily_totals(spark, state)), want)

    merge(lines.filter("line_id < 4"), [T(2024, 1, 2)])
    merge(lines, [T(2024, 1, 2)])
    M.compact_ledger(spark, state, ["tenant_id", "usage_date"])
    late = spark.createDataFrame([(77, "t1", T(2023, 2, 1), Decimal("9"), None, T(2024, 1, 1))], P.LINE_SCHEMA)
    merge(lines.unionByName(late), [T(2024, 1, 1), T(2024, 2, 1)])


def test_very_late_and_future_lines_count_in_the_stream(spark, tmp_path):
    # Made-up lines: one far in the future, then a normal one and one 134 days late.
    days = [[T(2024, 5, 1), T(2999, 1, 1)], [T(2024, 5, 2), T(2023, 12, 20)]]
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    for i, part in enumerate(days):
        rows = [(10 * i + k, "t1", day, Decimal("1"), None, T(2024, 5, 2)) for k, day in enumerate(part)]
        _land(spark, spark.createDataFrame(rows, P.LINE_SCHEMA), landing, f"part-{i}")
        S.start_daily_usage_stream(spark, landing, sink, ckpt, available_now=True).awaitTermination()
    assert S.read_daily_usage(spark, sink).count() == 4


def test_compaction_leaves_an_open_run_for_later(spark, tmp_path):
    state = str(tmp_path / "ledger")
    M.merge_batch(spark, state, "a", made_up_lines(spark), M.tenant_day_delta)
    before = M.current_daily_totals(spark, state).count()
    open_run = f"{state}/since=start/delta/run=r1"
    M.ledger_deltas(spark, state).selectExpr("'new' as tenant_id", "usage_date", "amount", "n_lines").limit(1).write.parquet(open_run)
    M.compact_ledger(spark, state, ["tenant_id", "usage_date"])
    assert M.current_daily_totals(spark, state).count() == before
    M.storage.commit(spark, open_run)
    assert M.current_daily_totals(spark, state).count() == before + 1


def test_merges_after_compaction_read_only_the_snapshot_and_newer_runs(spark, tmp_path):
    state, lines = str(tmp_path / "ledger"), made_up_lines(spark)
    keys = ["tenant_id", "usage_date"]

    def files_read():
        frames = [M.ledger_lines(spark, state), M.ledger_deltas(spark, state)]
        return {path for df in frames for path in df.inputFiles()}

    for i in range(1, 7):
        M.merge_batch(spark, state, f"b{i}", lines.filter(f"line_id = {i}"), M.tenant_day_delta)
    assert M.compact_ledger(spark, state, keys, least_runs=7) == 0
    assert M.compact_ledger(spark, state, keys) == 6
    assert not any("since=" in path for path in files_read())
    assert not M.merge_batch(spark, state, "again", lines, M.tenant_day_delta)
    late = spark.createDataFrame([(8, "t1", T(2024, 2, 3), Decimal("5"), None, T(2024, 5, 1))], P.LINE_SCHEMA)
    assert M.merge_batch(spark, state, "late", late, M.tenant_day_delta)
    assert not any("since=start" in path for path in files_read())
    # The second snapshot rewrites the month that changed and refers to the first for the other.
    assert M.compact_ledger(spark, state, keys) == 1
    assert M.ledger_lines(spark, state).count() == 7
    snapshots = {path.split("/run=")[1].split("/")[0] for path in M.ledger_lines(spark, state).inputFiles()}
    assert len(snapshots) == 2
    want = oracle.rows_of_spark(U.usage_summary(lines.unionByName(late), None, None, "DAILY"))
    assert not oracle.diff(oracle.rows_of_spark(M.current_daily_totals(spark, state)), want)


def test_empty_tables_give_no_rows(spark, tmp_path):
    contracts, lines = P.frames(spark)
    folder = str(tmp_path / "tables")
    contracts.write.parquet(f"{folder}/credit_contracts.parquet")
    lines.filter("false").write.parquet(f"{folder}/cost_lines.parquet")
    assert M.daily_usage_upsert(spark, folder).count() == 0
    assert M.monthly_consumption_upsert(spark, folder).count() == 0
    assert S.read_daily_usage(spark, str(tmp_path / "no-sink")).count() == 0
