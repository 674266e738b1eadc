-- monthly_statements: reference result in DuckDB SQL over the input tables.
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
  SELECT line_id, any_value(tenant_id) AS tenant_id, CAST(timezone('UTC', any_value(usage_ts)) AS DATE) AS d,
         any_value(amount) AS amount,
         CAST(date_trunc('month', greatest(timezone('UTC', any_value(usage_ts)), timezone('UTC', min(ingested_at)))) AS DATE) AS month
  FROM cost_lines WHERE amount IS NOT NULL GROUP BY line_id
),
postings AS (
  SELECT c.contract_id, l.month, date_trunc('month', l.d) < l.month AS late, l.amount
  FROM covered c JOIN lines l ON l.tenant_id = c.tenant_id AND l.d BETWEEN c.start_date AND c.covered_end
),
months AS (
  SELECT contract_id, CAST(unnest(generate_series(date_trunc('month', start_date), CAST(covered_end AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM covered
  UNION
  SELECT contract_id, month FROM postings
),
earlier AS (
  SELECT m.contract_id, m.month, coalesce(sum(p.amount), 0) AS amount
  FROM months m LEFT JOIN postings p ON p.contract_id = m.contract_id AND p.month < m.month
  GROUP BY m.contract_id, m.month
),
posted AS (
  SELECT m.contract_id, m.month,
         coalesce(sum(p.amount) FILTER (WHERE NOT p.late), 0) AS usage, coalesce(sum(p.amount) FILTER (WHERE p.late), 0) AS late_usage
  FROM months m LEFT JOIN postings p USING (contract_id, month)
  GROUP BY m.contract_id, m.month
)
SELECT contract_id, month, CAST(a.credit - e.amount AS DECIMAL(28,6)) AS opening_balance,
       CAST(usage AS DECIMAL(28,6)) AS usage, CAST(late_usage AS DECIMAL(28,6)) AS late_usage,
       CAST(a.credit - e.amount - usage - late_usage AS DECIMAL(28,6)) AS closing_balance
FROM posted JOIN earlier e USING (contract_id, month) JOIN active a USING (contract_id)
WHERE month <= ${last_month}
