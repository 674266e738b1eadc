-- response_usage_dedup: reference result in DuckDB SQL over the input tables.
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
)
SELECT tenant_id, granularity, time_usage_started, time_usage_ended, computed_amount, response_id FROM buckets
