-- forecast_detail: reference result in DuckDB SQL over the input tables.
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
)
SELECT contract_id, weekday_no, weekday, mean_amount, day_count, forecast_amount FROM detail
