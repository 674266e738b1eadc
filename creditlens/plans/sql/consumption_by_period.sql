-- consumption_by_period: reference result in DuckDB SQL over the input tables.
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
lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
)
SELECT p.contract_id, CAST(p.period_no AS INTEGER) AS period_no, p.period_start, p.period_end,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,6)) AS consumed
FROM periods p JOIN active a USING (contract_id)
LEFT JOIN lines l ON l.tenant_id = a.tenant_id AND l.d BETWEEN p.period_start AND p.period_end AND l.amount IS NOT NULL
GROUP BY p.contract_id, p.period_no, p.period_start, p.period_end
