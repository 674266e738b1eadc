-- usage_summary_daily: reference result in DuckDB SQL over the input tables.
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
)
SELECT tenant_id, date_trunc('day', ts) AS time_usage_started,
       date_trunc('day', ts) + INTERVAL 1 DAY AS time_usage_ended,
       CAST(sum(amount) AS DECIMAL(28,6)) AS computed_amount
FROM lines
WHERE ts >= ${start} AND ts < ${end}
GROUP BY tenant_id, date_trunc('day', ts)
