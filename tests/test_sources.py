"""Contract files and saved responses, checked against plain-Python parsing."""

from __future__ import annotations

import configparser
import datetime as dt
import json
import os
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.sources import contract_files as CF
from creditlens.sources import responses as RS
from creditlens.sources.tables import read_contract_files, read_responses

FILE_SCHEMA = "file_name string, body string, landed_at timestamp"


def python_scan(name: str, body: str):
    """Expected contract row of one file by configparser, or None if invalid."""
    if not name.startswith("config_"):
        return "skip"
    parser = configparser.ConfigParser(interpolation=None)
    try:
        parser.read_string(body)
    except configparser.Error:
        return None
    if parser.sections():
        return None
    d = parser.defaults()
    need = ["tenancy", "cliente", "credito", "inicio_contrato", "fim_contrato"]
    if any(k not in d for k in need) or d["tenancy"] == "" or d["cliente"] == "":
        return None
    if not re.fullmatch(r"[+-]?\d{1,16}(\.\d{1,2})?", d["credito"]):
        return None
    dates = []
    for k in ("inicio_contrato", "fim_contrato"):
        try:
            dates.append(dt.datetime.strptime(d[k], "%Y-%m-%dT%H:%M:%SZ").date())
        except ValueError:
            return None
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", d[k]):
            return None
    return (name, d["cliente"], d["tenancy"], Decimal(d["credito"]).quantize(Decimal("0.01")), dates[0], dates[1], d.get("ignore"))


def _expected(rows):
    out = {}
    for name, body in rows:
        got = python_scan(name, body)
        if got != "skip":
            out[name] = got
    return out


def _check(spark, files):
    scan = CF.scan_contract_files(files)
    valid = {r.contract_id: tuple(r)[:7] for r in scan.contracts.collect()}
    bad = {r.file_name for r in scan.quarantine.collect()}
    expected = _expected([(r.file_name, r.body) for r in files.collect()])
    assert valid == {k: v for k, v in expected.items() if v is not None}
    assert bad == {k for k, v in expected.items() if v is None}


def test_scan_matches_configparser_on_sample(spark, data_root):
    for sf in ("sf0.01", "sf0.1", "odd"):
        _check(spark, read_contract_files(spark, os.path.join(data_root, sf)))


def test_scan_odd_files(spark):
    # Made-up contract files: valid variants and broken ones.
    ok = "[DEFAULT]\ntenancy=t1\ncliente=Um\ncredito=10.50\ninicio_contrato=2023-01-01T00:00:00Z\nfim_contrato=2024-01-31T00:00:00Z\n"
    rows = [
        ("config_ok", ok),
        ("config_crlf", ok.replace("\n", "\r\n") + "ignore = true"),
        ("config_colon", ok.replace("cliente=Um", "Cliente : Um Dois ").replace("credito=10.50", "# comment\n; other\ncredito=7")),
        ("config_time", ok.replace("2024-01-31T00:00:00Z", "2024-01-31T13:53:26Z")),
        ("config_local_credit", ok.replace("10.50", "1.234,56")),
        ("config_bad_date", ok.replace("2024-01-31T00:00:00Z", "31/12/2025")),
        ("config_missing_end", ok.replace("fim_contrato=2024-01-31T00:00:00Z\n", "")),
        ("config_twice", ok + "credito=11\n"),
        ("config_no_header", ok.replace("[DEFAULT]\n", "")),
        ("Config_upper.bak", ok),
        ("keyX.pem", "-----BEGIN KEY-----\n"),
    ]
    files = spark.createDataFrame([(n, b, dt.datetime(2025, 1, 1)) for n, b in rows], FILE_SCHEMA)
    _check(spark, files)
    got = {r.contract_id: r for r in CF.contract_scan(files).collect()}
    assert set(got) == {"config_ok", "config_crlf", "config_colon", "config_time"}
    assert got["config_crlf"].ignore_flag == "true" and got["config_ok"].ignore_flag is None
    assert got["config_colon"].client == "Um Dois" and got["config_colon"].credit == Decimal("7.00")
    assert got["config_time"].end_date == dt.date(2024, 1, 31)
    reasons = {r.file_name: r.reason for r in CF.scan_contract_files(files).quarantine.collect()}
    assert reasons["config_twice"] == "duplicate key"
    assert reasons["config_missing_end"] == "missing fim_contrato"


def test_read_contract_folder_round_trip(spark, tmp_path):
    body = "[DEFAULT]\ntenancy=t9\ncliente=Nove\ncredito=5\ninicio_contrato=2023-01-01T00:00:00Z\nfim_contrato=2023-06-30T00:00:00Z\n"
    (tmp_path / "config_Nove").write_text(body)
    (tmp_path / "keyNove.pem").write_text("made-up key text for the test")
    (tmp_path / "leia-me.txt").write_text("notes")
    files = CF.read_contract_folder(spark, str(tmp_path))
    assert [r.file_name for r in files.collect()] == ["config_Nove"]
    row = CF.contract_scan(files).first()
    assert (row.tenant_id, row.credit, row.end_date) == ("t9", Decimal("5.00"), dt.date(2023, 6, 30))


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")


def test_usage_items_match_json_module(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    responses = read_responses(spark, path)
    expected, bad = [], set()
    for r in responses.select("response_id", "tenant_id", "granularity", "payload").collect():
        try:
            doc = json.loads(r.payload, parse_float=Decimal)
        except ValueError:
            bad.add(r.response_id)
            continue
        for it in doc.get("items") or []:
            amount = it.get("computed_amount")
            expected.append((r.response_id, r.tenant_id, r.granularity, ts(it["time_usage_started"]), ts(it["time_usage_ended"]), None if amount is None else Decimal(amount).normalize()))
    result = RS.flatten_responses(responses)
    got = [tuple(x)[:5] + (None if x[5] is None else x[5].normalize(),) for x in result.items.select(*RS.ITEM_COLUMNS).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.response_id for r in result.quarantine.collect()} == bad


def test_truncated_payload_is_quarantined(spark):
    # Made-up saved responses, one cut short.
    good = '{"tenant_id":"t","items":[{"computed_amount":1.25,"time_usage_started":"2024-01-01T00:00:00.000Z","time_usage_ended":"2024-01-02T00:00:00.000Z"}]}'
    rows = [(1, "t", "DAILY", good), (2, "t", "DAILY", good[:40]), (3, "t", "DAILY", '{"tenant_id":"t","items":[]}')]
    df = spark.createDataFrame(rows, "response_id long, tenant_id string, granularity string, payload string")
    df = df.withColumn("fetched_at", F.current_timestamp())
    result = RS.flatten_responses(df)
    assert [r.response_id for r in result.items.collect()] == [1]
    assert [r.response_id for r in result.quarantine.collect()] == [2]


def test_response_files_round_trip(spark, tmp_path):
    # Made-up saved responses as JSON lines, one line cut short.
    good = {"tenant_id": "t1", "items": [{"computed_amount": 2.5, "time_usage_started": "2024-01-01T00:00:00.000Z", "time_usage_ended": "2024-01-02T00:00:00.000Z"}, {"computed_amount": None, "time_usage_started": "2024-01-02T00:00:00.000Z", "time_usage_ended": "2024-01-03T00:00:00.000Z"}]}
    empty = {"tenant_id": "t2", "items": []}
    text = json.dumps(good) + "\n" + json.dumps(empty) + "\n" + json.dumps(good)[:50] + "\n"
    (tmp_path / "responses.jsonl").write_text(text)
    result = RS.read_response_files(spark, str(tmp_path))
    rows = sorted((r.tenant_id, r.time_usage_started, r.computed_amount) for r in result.items.collect())
    assert rows == [
        ("t1", dt.datetime(2024, 1, 1), Decimal("2.500000")),
        ("t1", dt.datetime(2024, 1, 2), None),
    ]
    assert [r.file_name for r in result.quarantine.collect()] == ["responses.jsonl"]


def test_quarantine_report_lists_both_sources(spark, data_root):
    from creditlens.plans.source_jobs import quarantine_report

    rows = quarantine_report(spark, os.path.join(data_root, "sf0.1")).collect()
    sources = {r.source for r in rows}
    assert sources == {"contract_files", "usage_responses"}
    assert all(r.reason for r in rows)


KEYS = ["tenancy", "cliente", "credito", "inicio_contrato", "fim_contrato", "ignore", "user", "region"]
VALUES = {
    "tenancy": st.sampled_from(["t1", "tenancy.c1..abc", ""]),
    "cliente": st.sampled_from(["Ana", "Comércio & Filhos", " Nome com espaços ", ""]),
    "credito": st.sampled_from(["58000.00", "0.00", "12", "1.234,56", "7.5", "-3.10", "1e3", "12.345"]),
    "inicio_contrato": st.sampled_from(["2023-01-01T00:00:00Z", "2024-02-29T10:11:12Z", "31/12/2025", "2023-02-30T00:00:00Z"]),
    "fim_contrato": st.sampled_from(["2024-01-31T00:00:00Z", "2025-12-01T23:59:59Z", "2024-13-01T00:00:00Z"]),
    "ignore": st.sampled_from(["true", "True", "false", " true", "1"]),
    "user": st.sampled_from(["user.c1..x"]),
    "region": st.sampled_from(["sa-east-x1"]),
}


@st.composite
def config_body(draw):
    # Made-up config files with the kinds of mess landed files show.
    keys = draw(st.lists(st.sampled_from(KEYS), min_size=3, max_size=10))
    lines = [] if draw(st.booleans()) and draw(st.integers(0, 9)) == 0 else ["[DEFAULT]"]
    for k in keys:
        sep = draw(st.sampled_from(["=", " = ", ": ", "="]))
        name = k.upper() if draw(st.integers(0, 7)) == 0 else k
        if draw(st.integers(0, 5)) == 0:
            lines.append(draw(st.sampled_from(["# comentario", "; outro", ""])))
        lines.append(f"{name}{sep}{draw(VALUES[k])}")
    end = draw(st.sampled_from(["\n", "\r\n"]))
    return end.join(lines) + (end if draw(st.booleans()) else "")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(config_body(), min_size=5, max_size=25))
def test_scan_matches_configparser_on_generated_files(spark, bodies):
    files = spark.createDataFrame(
        [(f"config_{i:03d}", b, dt.datetime(2025, 1, 1)) for i, b in enumerate(bodies)], FILE_SCHEMA
    )
    _check(spark, files)


def test_only_whole_json_documents_are_valid(spark):
    # Made-up payloads: valid ones first, then text left over or missing.
    valid = ['{"items":[]}', '{"a":1,"a":2}', " [1] ", "null"]
    invalid = ['{"items":[]} x', "{}{}", '{"items":[', "", None, "1,2"]
    from creditlens.sources.responses import is_json

    rows = spark.createDataFrame([(t,) for t in valid + invalid], "payload string")
    assert [r[0] for r in rows.select(is_json(rows["payload"])).collect()] == [True] * 4 + [False] * 6


def test_tabs_around_config_values_are_dropped(spark):
    from creditlens.sources.contract_files import scan_contract_files

    # A made-up contract file with tabs around keys and values.
    body = "[DEFAULT]\n\ttenancy\t=\tt1\t\ncredito =\t5.00\ninicio_contrato=2024-01-01T00:00:00Z\t\nfim_contrato=\t2024-12-31T00:00:00Z\ncliente=\tAn A\n"
    files = spark.createDataFrame([("config_a_1", body, None)], "file_name string, body string, landed_at timestamp")
    found = scan_contract_files(files)
    assert found.quarantine.count() == 0
    assert found.contracts.first()["client"] == "An A"
