"""Contract config files: reading a landing folder and parsing the INI text.

A contract file is named ``config_<something>`` and holds a ``[DEFAULT]``
header followed by ``key=value`` (or ``key: value``) lines. Keys are
case-insensitive, blanks around keys and values are dropped, lines starting
with ``#`` or ``;`` are comments and CR LF equals LF. The connection keys
(``user``, ``fingerprint``, ``region``, ``key_file``) are never loaded.

Parsing is a per-row projection over the file's text with Spark's array
functions, so it needs no shuffle and no Python worker, and each file is
parsed independently of the others. Files that fail a check are returned in
a quarantine frame with the file name and the reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import configure

CONFIG_PREFIX = "config_"

# Keys every contract file must carry (contract file key names).
REQUIRED_KEYS = ["tenancy", "cliente", "credito", "inicio_contrato", "fim_contrato"]

# Timestamp text of the contract bounds, e.g. 2023-01-01T00:00:00Z.
BOUND_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Credit text: plain decimal, '.' as the decimal point, at most two decimals,
# at most 16 integer digits so it fits decimal(18,2).
CREDIT_PATTERN = r"^[+-]?\d{1,16}(\.\d{1,2})?$"

CONTRACT_FIELDS = [
    "contract_id",
    "client",
    "tenant_id",
    "credit",
    "start_date",
    "end_date",
    "ignore_flag",
]


@dataclass
class ScanResult:
    """Parsed contracts and the quarantined files of one scan."""

    contracts: DataFrame
    quarantine: DataFrame


def read_contract_folder(spark: SparkSession, path: str) -> DataFrame:
    """A landing folder of contract files as ``file_name, body, landed_at``.

    Only files named ``config_*`` are read (not recursive); each file is one
    row holding its whole text. ``landed_at`` is the file's modification time.
    """
    configure(spark)
    raw = (
        spark.read.option("pathGlobFilter", f"{CONFIG_PREFIX}*")
        .option("recursiveFileLookup", False)
        .text(path, wholetext=True)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _strip(text: Column) -> Column:
    """The text without blanks and tabs around it."""
    return F.btrim(text, F.lit(" \t"))


def _is_header(line: Column) -> Column:
    return _strip(line).rlike(r"^\[.*\]$")


def _value_of(entries: Column, key: str) -> Column:
    match = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(match, F.lit(1))["value"]


def parse_contract_files(files: DataFrame) -> DataFrame:
    """Every ``config_*`` file with its parsed fields and a list of problems.

    Columns: ``file_name, landed_at``, the contract fields, and ``problems``
    (an empty array for a valid file). Other files are dropped.
    """
    configs = files.filter(F.col("file_name").startswith(CONFIG_PREFIX))
    lines = F.split(F.coalesce(F.col("body"), F.lit("")), r"\r\n|\n|\r")
    meaningful = F.filter(
        lines,
        lambda l: (_strip(l) != "") & ~_strip(l).startswith("#") & ~_strip(l).startswith(";"),
    )
    body_lines = F.filter(meaningful, lambda l: ~_is_header(l))
    entries = F.transform(
        body_lines,
        lambda l: F.struct(
            F.lower(_strip(F.regexp_extract(l, r"^([^=:]*)[=:]", 1))).alias("key"),
            _strip(F.regexp_extract(l, r"^[^=:]*[=:](.*)$", 1)).alias("value"),
            l.rlike(r"[=:]").alias("has_sep"),
        ),
    )
    staged = configs.select(
        "file_name",
        "landed_at",
        meaningful.alias("_lines"),
        entries.alias("_entries"),
    )
    e = F.col("_entries")
    keys = F.transform(e, lambda x: x["key"])
    values = {k: _value_of(e, k) for k in REQUIRED_KEYS + ["ignore"]}
    credit_text = values["credito"]
    start_text = values["inicio_contrato"]
    end_text = values["fim_contrato"]

    def bound_ok(text: Column) -> Column:
        return text.rlike(BOUND_PATTERN) & F.try_to_timestamp(text, F.lit(BOUND_FORMAT)).isNotNull()

    checks = [
        F.when(
            F.coalesce(_strip(F.try_element_at(F.col("_lines"), F.lit(1))), F.lit("")) != "[DEFAULT]",
            F.lit("missing [DEFAULT] header"),
        ),
        F.when(
            F.size(F.filter(F.col("_lines"), _is_header)) > 1,
            F.lit("more than one section"),
        ),
        F.when(
            F.exists(e, lambda x: ~x["has_sep"] | (x["key"] == "")),
            F.lit("line without key and value"),
        ),
        F.when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("duplicate key")),
    ]
    for k in REQUIRED_KEYS:
        checks.append(F.when(values[k].isNull(), F.lit(f"missing {k}")))
    for k in ("tenancy", "cliente"):
        checks.append(F.when(values[k] == "", F.lit(f"empty {k}")))
    checks.append(
        F.when(credit_text.isNotNull() & ~credit_text.rlike(CREDIT_PATTERN), F.lit("invalid credito"))
    )
    checks.append(F.when(start_text.isNotNull() & ~bound_ok(start_text), F.lit("invalid inicio_contrato")))
    checks.append(F.when(end_text.isNotNull() & ~bound_ok(end_text), F.lit("invalid fim_contrato")))
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())

    valid_credit = credit_text.rlike(CREDIT_PATTERN)
    return staged.select(
        "file_name",
        "landed_at",
        F.col("file_name").alias("contract_id"),
        values["cliente"].alias("client"),
        values["tenancy"].alias("tenant_id"),
        F.when(valid_credit, credit_text).cast("decimal(18,2)").alias("credit"),
        F.to_date(F.try_to_timestamp(start_text, F.lit(BOUND_FORMAT))).alias("start_date"),
        F.to_date(F.try_to_timestamp(end_text, F.lit(BOUND_FORMAT))).alias("end_date"),
        values["ignore"].alias("ignore_flag"),
        problems.alias("problems"),
    )


def scan_contract_files(files: DataFrame) -> ScanResult:
    """Valid contract rows and the quarantined files (``file_name, reason``)."""
    parsed = parse_contract_files(files)
    ok = F.size("problems") == 0
    contracts = parsed.filter(ok).select(*CONTRACT_FIELDS, "landed_at")
    quarantine = parsed.filter(~ok).select(
        "file_name", F.concat_ws("; ", "problems").alias("reason"), "landed_at"
    )
    return ScanResult(contracts=contracts, quarantine=quarantine)


def contract_scan(files: DataFrame) -> DataFrame:
    """Typed contract rows of the valid config files."""
    return scan_contract_files(files).contracts.select(*CONTRACT_FIELDS)
