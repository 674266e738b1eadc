"""Reference results of the jobs written as DuckDB SQL.

Each job with a plain SQL statement of its result has a ``.sql`` file of the
same name in ``plans/sql``. The statements read the input tables registered
as views under their table names and serve as independent checks of the
Spark plans; where one exists they use a different method (a recursive loop
for request periods, date listing for weekday counts).
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from creditlens.plans import defaults

SQL_DIR = Path(__file__).with_name("sql")

DEFAULT_PARAMS = {
    "as_of": defaults.AS_OF,
    "start": None,
    "end": None,
    "cutoff": defaults.RESTATEMENT_CUTOFF,
    "first": defaults.HISTORY_FIRST,
    "last": defaults.HISTORY_LAST,
    "factor": defaults.SPIKE_FACTOR,
    "last_month": defaults.STATEMENT_MONTH,
    "history_days": defaults.FEED_HISTORY_DAYS,
}


def sql_literal(value) -> str:
    """A DuckDB literal for a parameter value; None is an open time bound."""
    if value is None:
        return "TIMESTAMP 'infinity'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """The SQL of job ``name`` with its parameters filled in."""
    values = {**DEFAULT_PARAMS, **params}
    literals = {k: sql_literal(v) for k, v in values.items()}
    if values.get("start") is None:
        literals["start"] = "TIMESTAMP '-infinity'"
    text = (SQL_DIR / f"{name}.sql").read_text()
    for key, literal in literals.items():
        text = text.replace("${" + key + "}", literal)
    return text
