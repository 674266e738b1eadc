-- projected_exhaustion_date: reference result in DuckDB SQL over the input tables.
-- Brute force: every day from the report date through the end date is listed
-- with its weekday mean, and the first day whose running sum reaches the
-- balance is the exhaustion date.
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
  WHERE timezone('UTC', usage_ts) < ${as_of}
),
monthly AS (
  SELECT c.contract_id, CAST(date_trunc('month', l.d) AS DATE) AS month, sum(l.amount) AS computed_amount
  FROM covered c JOIN lines l ON l.tenant_id = c.tenant_id AND l.d BETWEEN c.start_date AND c.covered_end
  WHERE l.amount IS NOT NULL
  GROUP BY c.contract_id, CAST(date_trunc('month', l.d) AS DATE)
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
),
profile AS (
  SELECT contract_id, end_date, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_no,
         CAST(CAST(sum(amount) AS VARCHAR) AS DOUBLE) / count(*) AS mean_amount
  FROM history
  GROUP BY contract_id, end_date, dayofweek(d) + 1
),
horizon AS (
  SELECT contract_id,
         CAST(unnest(generate_series(CAST(${as_of} AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM active
),
running AS (
  SELECT h.contract_id, h.d,
         sum(coalesce(p.mean_amount, 0.0)) OVER (PARTITION BY h.contract_id ORDER BY h.d
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS forecast_so_far
  FROM horizon h
  LEFT JOIN profile p ON p.contract_id = h.contract_id AND p.weekday_no = dayofweek(h.d) + 1
),
balances AS (
  SELECT a.contract_id, a.client, a.end_date,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) - coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS balance
  FROM active a
  LEFT JOIN (SELECT contract_id, sum(computed_amount) AS consumed FROM monthly GROUP BY contract_id) m USING (contract_id)
),
first_day AS (
  SELECT r.contract_id, min(r.d) AS exhaustion_date
  FROM running r JOIN balances b USING (contract_id)
  WHERE b.balance > 0 AND r.forecast_so_far >= b.balance
  GROUP BY r.contract_id
)
SELECT b.contract_id, b.client, b.end_date, b.balance,
       CASE WHEN b.balance IS NULL THEN NULL
            WHEN b.balance <= 0 THEN 'exhausted'
            WHEN f.exhaustion_date IS NOT NULL THEN 'runs_out'
            ELSE 'lasts' END AS status,
       f.exhaustion_date,
       CAST(b.end_date - f.exhaustion_date AS INTEGER) AS days_early
FROM balances b
LEFT JOIN first_day f USING (contract_id)
