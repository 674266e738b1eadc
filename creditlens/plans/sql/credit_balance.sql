-- credit_balance: reference result in DuckDB SQL over the input tables.
WITH RECURSIVE periods AS (
  -- A period starting on day s ends on the earlier of the last day of the end
  -- month and the latest month end no later than s + 366 days.
  SELECT contract_id, 1 AS period_no, start_date AS period_start, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(start_date + 366) = start_date + 366 THEN start_date + 366
                    ELSE CAST(date_trunc('month', start_date + 366) AS DATE) - 1 END) AS period_end
  FROM credit_contracts
  WHERE start_date < end_date
  UNION ALL
  SELECT contract_id, period_no + 1, period_end + 1, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(period_end + 367) = period_end + 367 THEN period_end + 367
                    ELSE CAST(date_trunc('month', period_end + 367) AS DATE) - 1 END)
  FROM periods
  WHERE period_end + 1 < end_date
),
active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
),
covered AS (
  SELECT a.contract_id, a.tenant_id, a.start_date, max(p.period_end) AS covered_end
  FROM active a JOIN periods p USING (contract_id)
  GROUP BY a.contract_id, a.tenant_id, a.start_date
),
lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
),
monthly AS (
  SELECT c.contract_id, CAST(date_trunc('month', l.d) AS DATE) AS month, sum(l.amount) AS computed_amount
  FROM covered c JOIN lines l ON l.tenant_id = c.tenant_id AND l.d BETWEEN c.start_date AND c.covered_end
  WHERE l.amount IS NOT NULL
  GROUP BY c.contract_id, CAST(date_trunc('month', l.d) AS DATE)
)
SELECT a.contract_id, CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) AS credit,
       coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS consumed,
       CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) - coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS balance
FROM active a
LEFT JOIN (SELECT contract_id, sum(computed_amount) AS consumed FROM monthly GROUP BY contract_id) m USING (contract_id)
