"""creditlens: prepaid cloud-credit consumption and forecast analytics on Spark.

Given a register of credit contracts and a table of raw cost lines, the
library answers, for every contract at once, how much of the credit is spent
and how much is expected to remain or be owed at the end of the term.

Layout:

- ``functions``: column expressions for calendar rules and labels.
- ``sources``: readers and parsers for contract files, saved usage responses
  and the parquet tables.
- ``operators``: DataFrame-to-DataFrame building blocks (contracts, usage,
  forecast, report, responses).
- ``plans``: end-to-end jobs over a folder of tables, including batch
  merges and report writers.
- ``streaming``: Structured Streaming jobs over arriving cost lines.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
