-- statistics_history: reference result in DuckDB SQL over the input tables.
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
months AS (
  SELECT CAST(unnest(generate_series(CAST(${first} AS TIMESTAMP), CAST(${last} AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS as_of
),
spent AS (
  SELECT c.contract_id, m.as_of, sum(l.amount) AS consumed
  FROM covered c CROSS JOIN months m
  JOIN lines l ON l.tenant_id = c.tenant_id AND l.d BETWEEN c.start_date AND c.covered_end AND l.d < m.as_of
  WHERE l.amount IS NOT NULL
  GROUP BY c.contract_id, m.as_of
),
hist AS (
  SELECT a.contract_id, a.end_date, m.as_of, l.d, sum(l.amount) AS amount
  FROM active a CROSS JOIN months m JOIN lines l ON l.tenant_id = a.tenant_id
  WHERE l.amount IS NOT NULL
    AND l.d >= CAST(CAST(date_trunc('month', m.as_of - 1) AS DATE) - INTERVAL 2 MONTH AS DATE)
    AND l.d < CAST(date_trunc('month', m.as_of - 1) AS DATE)
    AND l.d < m.as_of
  GROUP BY a.contract_id, a.end_date, m.as_of, l.d
),
prof AS (
  SELECT contract_id, end_date, as_of, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_no,
         CAST(CAST(sum(amount) AS VARCHAR) AS DOUBLE) / count(*) AS mean_amount
  FROM hist GROUP BY contract_id, end_date, as_of, dayofweek(d) + 1
),
left_days AS (
  SELECT p.contract_id, p.as_of, p.weekday_no, p.mean_amount,
         (SELECT count(*) FROM (SELECT unnest(generate_series(CAST(p.as_of AS TIMESTAMP), CAST(p.end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS x) s
          WHERE dayofweek(s.x) + 1 = p.weekday_no) AS day_count
  FROM prof p
),
fc AS (
  SELECT contract_id, as_of, sum(mean_amount * day_count ORDER BY weekday_no) AS forecast
  FROM left_days GROUP BY contract_id, as_of
),
rowsx AS (
  SELECT a.contract_id, m.as_of, a.client,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) AS credit,
         coalesce(CAST(CAST(s.consumed AS VARCHAR) AS DOUBLE), 0.0) AS consumed,
         CAST((m.as_of - a.start_date) - 1 AS INTEGER) AS days_elapsed,
         CAST(a.end_date - a.start_date AS INTEGER) AS days_total,
         coalesce(f.forecast, 0.0) AS forecast
  FROM active a CROSS JOIN months m
  LEFT JOIN spent s ON s.contract_id = a.contract_id AND s.as_of = m.as_of
  LEFT JOIN fc f ON f.contract_id = a.contract_id AND f.as_of = m.as_of
)
SELECT contract_id, as_of, client, credit, consumed, credit - consumed AS balance,
       CAST(days_elapsed AS VARCHAR) || ' de ' || CAST(days_total AS VARCHAR) AS day_label,
       CAST(days_total - days_elapsed AS INTEGER) AS days_remaining,
       forecast, (credit - consumed) - forecast AS surplus,
       CASE WHEN credit <> 0 THEN printf('%.2f', ((credit - consumed) - forecast) / credit * 100) || '%' END AS surplus_pct_label
FROM rowsx
