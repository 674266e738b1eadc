-- credit_alerts: reference result in DuckDB SQL over the input tables.
WITH RECURSIVE periods AS (
  -- A period starting on day s ends on the earlier of the last day of the end
  -- month and the latest month end no later than s + 366 days.
  SELECT contract_id, tenant_id, credit, start_date AS period_start, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(start_date + 366) = start_date + 366 THEN start_date + 366
                    ELSE CAST(date_trunc('month', start_date + 366) AS DATE) - 1 END) AS period_end
  FROM credit_contracts
  WHERE start_date < end_date AND credit > 0 AND ignore_flag IS DISTINCT FROM 'true'
  UNION ALL
  SELECT contract_id, tenant_id, credit, period_end + 1, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(period_end + 367) = period_end + 367 THEN period_end + 367
                    ELSE CAST(date_trunc('month', period_end + 367) AS DATE) - 1 END)
  FROM periods
  WHERE period_end + 1 < end_date
),
lines AS (
  SELECT line_id, any_value(tenant_id) AS tenant_id, CAST(timezone('UTC', any_value(usage_ts)) AS DATE) AS d,
         any_value(amount) AS amount, timezone('UTC', min(ingested_at)) AS arrived
  FROM cost_lines GROUP BY line_id
),
running AS (
  SELECT contract_id, credit, arrived,
         sum(amount) OVER (PARTITION BY contract_id ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS consumed
  FROM periods p JOIN lines l ON l.tenant_id = p.tenant_id AND l.d BETWEEN p.period_start AND p.period_end
)
SELECT contract_id, level, min(arrived) AS reached_at, CAST(arg_min(consumed, arrived) AS DECIMAL(28,6)) AS consumed
FROM running, (VALUES (50), (80), (100)) AS levels(level)
WHERE consumed * 100 >= credit * level
GROUP BY contract_id, level
