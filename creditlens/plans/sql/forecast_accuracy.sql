-- forecast_accuracy: reference result in DuckDB SQL over the input tables.
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
),
months AS (
  SELECT CAST(unnest(generate_series(CAST(${first} AS TIMESTAMP), CAST(${last} AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS as_of
),
ended AS (
  SELECT * FROM credit_contracts
  WHERE ignore_flag IS DISTINCT FROM 'true'
    AND end_date < (SELECT max(CAST(timezone('UTC', usage_ts) AS DATE)) FROM cost_lines)
),
hist AS (
  SELECT a.contract_id, a.end_date, m.as_of, l.d, sum(l.amount) AS amount
  FROM ended a CROSS JOIN months m JOIN lines l ON l.tenant_id = a.tenant_id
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
measured AS (
  SELECT e.contract_id, m.as_of, coalesce(f.forecast, 0.0) AS forecast,
         CAST(CAST(coalesce((SELECT sum(l.amount) FROM lines l
                             WHERE l.tenant_id = e.tenant_id AND l.amount IS NOT NULL
                               AND l.d BETWEEN m.as_of AND e.end_date), 0) AS VARCHAR) AS DOUBLE) AS actual
  FROM ended e JOIN months m ON m.as_of <= e.end_date
  LEFT JOIN fc f ON f.contract_id = e.contract_id AND f.as_of = m.as_of
)
SELECT contract_id, CAST(count(*) AS INTEGER) AS months,
       sum(abs(actual - forecast) ORDER BY as_of) / count(*) AS mean_abs_error,
       sum(CASE WHEN actual <> 0 THEN abs(actual - forecast) / abs(actual) END ORDER BY as_of)
         / count(CASE WHEN actual <> 0 THEN 1 END) AS mean_rel_error,
       sum(actual - forecast ORDER BY as_of) / count(*) AS bias
FROM measured GROUP BY contract_id
