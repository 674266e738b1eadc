"""Default parameters of the jobs when a caller gives none.

Report dates are explicit parameters everywhere (never the wall clock), so a
run can be replayed. These defaults describe a mid-2025 report over usage
recorded from 2023 to 2025; production callers pass their own.
"""

from __future__ import annotations

import datetime as dt

# Report date of the statistics and forecast jobs.
AS_OF = dt.date(2025, 6, 15)

# First and last month start replayed by the history and backtest jobs: from
# the first month of usage to the first month whose lookback holds its last.
HISTORY_FIRST = dt.date(2023, 1, 1)
HISTORY_LAST = dt.date(2026, 2, 1)

# Reporting cutoff for the restatement job (arrival time, UTC).
RESTATEMENT_CUTOFF = dt.datetime(2025, 7, 1)

# Arrival-time cut points splitting cost lines into merge batches.
BATCH_CUTS = (
    dt.datetime(2024, 1, 1),
    dt.datetime(2024, 7, 1),
    dt.datetime(2025, 1, 1),
    dt.datetime(2025, 7, 1),
)

# How many times its usual amount a day must cost to be reported as a spike.
SPIKE_FACTOR = 3.0

# Last month whose statements the statement job issues.
STATEMENT_MONTH = dt.date(2025, 5, 1)

# Days before a tenant's last arrival that tell how regular its feed is.
FEED_HISTORY_DAYS = 90
