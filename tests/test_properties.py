"""Properties: results depend on neither partitioning nor unrelated contracts."""

from __future__ import annotations

import datetime as dt
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
import portfolio as P
from creditlens.operators import contracts as C
from creditlens.operators import report as R
from creditlens.operators import usage as U

AS_OF = dt.date(2024, 5, 20)
TENANTS = ["ta", "tb", "tc"]

line = st.tuples(
    st.sampled_from(TENANTS),
    st.datetimes(min_value=dt.datetime(2023, 10, 1), max_value=dt.datetime(2024, 9, 30)),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=6, allow_nan=False)),
)
contract = st.tuples(
    st.sampled_from(TENANTS),
    st.dates(min_value=dt.date(2023, 9, 1), max_value=dt.date(2024, 8, 1)),
    st.integers(min_value=-10, max_value=500),
    st.decimals(min_value=0, max_value=5000, places=2, allow_nan=False),
    st.sampled_from([None, "true", "True", "false", " true"]),
)


def _frames(spark, lines, contracts):
    # Made-up lines and contracts drawn by Hypothesis; every third line is repeated.
    rows = []
    for i, (t, ts, a) in enumerate(lines):
        row = (i, t, ts, a, "compute", ts + dt.timedelta(days=1))
        rows.append(row)
        if i % 3 == 0:
            rows.append(row)
    regs = [
        (f"k{i:03d}", f"n{i}", t, c, s, s + dt.timedelta(days=d), flag, P.STAMP)
        for i, (t, s, d, c, flag) in enumerate(contracts)
    ]
    return spark.createDataFrame(rows, P.LINE_SCHEMA), spark.createDataFrame(regs, P.CONTRACT_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60), st.lists(contract, min_size=2, max_size=6))
def test_statistics_invariant(spark, lines, contracts):
    lines_df, regs = _frames(spark, lines, contracts)
    active = C.active_contracts(regs)
    base = oracle.rows_of_spark(R.contract_statistics(active, lines_df, AS_OF))
    # Repartitioning the lines changes nothing (sums are exact decimals and
    # forecast doubles are added in weekday order).
    shuffled = lines_df.repartition(7, "line_id").sortWithinPartitions("usage_ts")
    assert not oracle.diff(oracle.rows_of_spark(R.contract_statistics(active, shuffled, AS_OF)), base)
    # Dropping one contract leaves the others' rows unchanged.
    first = sorted(r[0] for r in base)[:1]
    if first:
        others = oracle.rows_of_spark(R.contract_statistics(active.filter(active.contract_id != first[0]), lines_df, AS_OF))
        assert not oracle.diff(others, [r for r in base if r[0] != first[0]])
    # Granularities agree on totals.
    totals = [
        U.usage_summary(lines_df, None, None, g).groupBy().sum("computed_amount").first()[0]
        for g in ("HOURLY", "DAILY", "MONTHLY")
    ]
    assert totals[0] == totals[1] == totals[2]
    # Weekday counts add up to the days left.
    counts = {}
    for r in C.remaining_weekdays(active, AS_OF).collect():
        counts[r.contract_id] = counts.get(r.contract_id, 0) + r.day_count
    ends = {r.contract_id: r.end_date for r in active.collect()}
    for cid, n in counts.items():
        assert n == max((ends[cid] - AS_OF).days + 1, 0)
