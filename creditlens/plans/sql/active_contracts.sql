-- active_contracts: reference result in DuckDB SQL over the input tables.
WITH active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
)
SELECT contract_id, client, tenant_id, credit, start_date, end_date, ignore_flag,
       timezone('UTC', updated_at) AS updated_at
FROM active
