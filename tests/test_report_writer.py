"""Written reports read back equal, and a rerun replaces the earlier one."""

from __future__ import annotations

import oracle
from creditlens.plans import defaults, report_jobs, report_writer, source_jobs


def test_report_round_trip_and_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    first = oracle.rows_of_spark(report_writer.write_report(spark, sf001, out_dir=out))
    report = report_writer.read_report(spark, out, defaults.AS_OF)
    expected = {
        "monthly_consumption": report_jobs.monthly_consumption(spark, sf001),
        "trailing_daily_usage": report_jobs.trailing_daily_usage(spark, sf001),
        "forecast_detail": report_jobs.forecast_detail(spark, sf001),
        "contract_statistics": report_jobs.contract_statistics(spark, sf001),
    }
    for name, df in expected.items():
        written = getattr(report, name)
        # Same names and types; parquet reads every column back as nullable.
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in df.schema], name
        assert not oracle.diff(oracle.rows_of_spark(written), oracle.rows_of_spark(df)), name
    # A rerun for the same date replaces what readers see; it never appends.
    report_writer.write_report(spark, sf001, out_dir=out)
    again = report_writer.read_report(spark, out, defaults.AS_OF)
    assert sorted(oracle.rows_of_spark(again.contract_statistics)) == sorted(first)
    assert again.monthly_consumption.count() == report.monthly_consumption.count()


def test_client_report_side_outputs(spark, sf001):
    cid = report_writer.first_active_contract(spark, sf001)
    parts = report_writer.client_report_parts(spark, sf001, cid)
    for name in ("monthly_consumption", "trailing_daily_usage", "forecast_detail"):
        mine = oracle.rows_of_spark(getattr(parts, name))
        everyone = [r for r in oracle.rows_of_spark(getattr(report_jobs, name)(spark, sf001)) if r[0] == cid]
        assert not oracle.diff(mine, everyone), name
    assert report_writer.client_report(spark, sf001, contract_id="no such contract").count() == 0


def test_client_report_writes_its_side_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "client")
    row = report_writer.client_report(spark, sf001, out_dir=out).collect()
    written = report_writer.read_report(spark, out, defaults.AS_OF)
    parts = report_writer.client_report_parts(spark, sf001, row[0]["contract_id"])
    for name in report_writer.REPORT_TABLES:
        want = parts.statistics if name == "contract_statistics" else getattr(parts, name)
        assert not oracle.diff(oracle.rows_of_spark(getattr(written, name)), oracle.rows_of_spark(want)), name


def test_scans_write_what_they_set_aside(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    everything = {(r["source"], r["item"], r["reason"]) for r in source_jobs.quarantine_report(spark, folder).collect()}
    found = set()
    for job, source in ((source_jobs.contract_scan, "contract_files"), (source_jobs.usage_items, "usage_responses")):
        assert job(spark, folder, out_dir=str(tmp_path / source)).count()
        found |= {(source, str(r[0]), r["reason"]) for r in source_jobs.read_quarantine(spark, str(tmp_path / source)).collect()}
    assert found == everything and len({source for source, *_ in found}) == 2
