-- silent_feeds: reference result in DuckDB SQL over the input tables.
WITH days AS (
  SELECT DISTINCT tenant_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day
  FROM cost_lines WHERE timezone('UTC', ingested_at) < ${as_of}
),
latest AS (
  SELECT tenant_id, max(day) AS last_arrival FROM days GROUP BY tenant_id
),
-- Every recent arrival day beside the next one.
gaps AS (
  SELECT d.tenant_id, min(n.day) - d.day AS gap
  FROM latest l JOIN days d ON d.tenant_id = l.tenant_id AND d.day >= l.last_arrival - ${history_days}
  JOIN days n ON n.tenant_id = d.tenant_id AND n.day > d.day
  GROUP BY d.tenant_id, d.day
),
feeds AS (
  SELECT tenant_id, last_arrival, CAST(${as_of} - last_arrival AS INTEGER) AS silent_days,
         CAST(coalesce((SELECT max(gap) FROM gaps g WHERE g.tenant_id = l.tenant_id), 1) AS INTEGER) AS longest_gap
  FROM latest l
)
SELECT c.contract_id, c.tenant_id, last_arrival, silent_days, longest_gap
FROM credit_contracts c LEFT JOIN feeds f ON f.tenant_id = c.tenant_id
WHERE c.ignore_flag IS DISTINCT FROM 'true' AND c.start_date < ${as_of} AND c.end_date >= ${as_of}
  AND (last_arrival IS NULL OR silent_days > longest_gap)
