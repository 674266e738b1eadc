-- lookback_coverage: reference result in DuckDB SQL over the input tables.
WITH active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
),
lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
),
bounds AS (
  SELECT CAST(CAST(date_trunc('month', ${as_of} - 1) AS DATE) - INTERVAL 2 MONTH AS DATE) AS lo,
         CAST(date_trunc('month', ${as_of} - 1) AS DATE) AS hi
),
history AS (
  SELECT a.contract_id, a.end_date, l.d, sum(l.amount) AS amount
  FROM active a JOIN lines l ON l.tenant_id = a.tenant_id CROSS JOIN bounds b
  WHERE l.amount IS NOT NULL AND l.d >= b.lo AND l.d < b.hi
  GROUP BY a.contract_id, a.end_date, l.d
)
SELECT a.contract_id, CAST(b.hi - b.lo AS INTEGER) AS lookback_days,
       CAST(count(t.d) AS INTEGER) AS history_days,
       CAST(7 - count(DISTINCT dayofweek(t.d)) AS INTEGER) AS weekdays_without_history
FROM active a CROSS JOIN bounds b LEFT JOIN history t USING (contract_id)
GROUP BY a.contract_id, b.hi, b.lo
