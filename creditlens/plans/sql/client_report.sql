-- client_report: reference result in DuckDB SQL over the input tables.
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
remaining AS (
  SELECT a.contract_id, w.weekday_no,
         CAST(count(x.d) AS BIGINT) AS day_count
  FROM active a
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS weekday_no FROM range(1, 8)) w
  LEFT JOIN (
    SELECT contract_id, CAST(unnest(generate_series(CAST(${as_of} AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM active
  ) x ON x.contract_id = a.contract_id AND dayofweek(x.d) + 1 = w.weekday_no
  GROUP BY a.contract_id, w.weekday_no
),
detail AS (
  SELECT p.contract_id, p.weekday_no, list_extract(['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'], p.weekday_no) AS weekday,
         p.mean_amount, r.day_count, p.mean_amount * r.day_count AS forecast_amount
  FROM profile p JOIN remaining r USING (contract_id, weekday_no)
),
stats AS (
  SELECT a.contract_id, a.client,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) AS credit,
         coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS consumed,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) - coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS balance,
         CAST((${as_of} - a.start_date) - 1 AS INTEGER) AS days_elapsed,
         CAST(a.end_date - a.start_date AS INTEGER) AS days_total,
         coalesce(f.forecast, 0.0) AS forecast
  FROM active a
  LEFT JOIN (SELECT contract_id, sum(computed_amount) AS consumed FROM monthly GROUP BY contract_id) m USING (contract_id)
  LEFT JOIN (SELECT contract_id, sum(forecast_amount ORDER BY weekday_no) AS forecast FROM detail GROUP BY contract_id) f USING (contract_id)
), surplus AS (
  SELECT *, balance - forecast AS surplus,
         CASE WHEN credit <> 0 THEN (balance - forecast) / credit * 100 END AS surplus_pct
  FROM stats
)
SELECT contract_id, client, credit, consumed, balance,
       CAST(days_elapsed AS VARCHAR) || ' de ' || CAST(days_total AS VARCHAR) AS day_label,
       CAST(days_total - days_elapsed AS INTEGER) AS days_remaining,
       forecast, surplus,
       CASE WHEN surplus_pct IS NOT NULL THEN printf('%.2f', surplus_pct) || '%' END AS surplus_pct_label
FROM surplus
WHERE contract_id = (SELECT min(contract_id) FROM active)
