-- distinct_cost_lines: reference result in DuckDB SQL over the input tables.
SELECT DISTINCT ON (line_id) line_id, tenant_id, timezone('UTC', usage_ts) AS usage_ts, amount, service,
       timezone('UTC', ingested_at) AS ingested_at
FROM cost_lines
