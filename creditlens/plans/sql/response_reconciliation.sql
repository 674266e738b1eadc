-- response_reconciliation: reference result in DuckDB SQL over the input tables.
WITH items AS (
  SELECT response_id, tenant_id, granularity, fetched_at,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item
  FROM usage_responses
  WHERE json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
),
flat AS (
  SELECT response_id, tenant_id, granularity, fetched_at,
         timezone('UTC', CAST(json_extract_string(item, '$.time_usage_started') AS TIMESTAMPTZ)) AS time_usage_started,
         timezone('UTC', CAST(json_extract_string(item, '$.time_usage_ended') AS TIMESTAMPTZ)) AS time_usage_ended,
         CAST(json_extract_string(item, '$.computed_amount') AS DECIMAL(38,6)) AS computed_amount
  FROM items
),
buckets AS (
  SELECT tenant_id, granularity, time_usage_started, time_usage_ended, computed_amount, response_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tenant_id, granularity, time_usage_started
      ORDER BY fetched_at DESC, response_id DESC, time_usage_ended DESC NULLS LAST, computed_amount DESC NULLS LAST) AS rn
    FROM flat)
  WHERE rn = 1
),
lines AS (
  SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS ts,
         CAST(timezone('UTC', usage_ts) AS DATE) AS d, amount, timezone('UTC', ingested_at) AS arrived
  FROM cost_lines
)
SELECT tenant_id, granularity, time_usage_started, computed_amount, line_amount,
       CAST(computed_amount - coalesce(line_amount, 0) AS DECIMAL(38,6)) AS difference
FROM (
  SELECT b.tenant_id, b.granularity, b.time_usage_started, b.computed_amount,
         CAST(sum(l.amount) AS DECIMAL(28,6)) AS line_amount
  FROM buckets b LEFT JOIN lines l
    ON l.tenant_id = b.tenant_id AND l.ts >= b.time_usage_started AND l.ts < b.time_usage_ended
  WHERE b.computed_amount IS NOT NULL
  GROUP BY b.tenant_id, b.granularity, b.time_usage_started, b.computed_amount
)
WHERE line_amount IS NULL OR computed_amount <> line_amount
