-- contract_progress: reference result in DuckDB SQL over the input tables.
WITH active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
)
SELECT contract_id,
       CAST((${as_of} - start_date) - 1 AS INTEGER) AS days_elapsed,
       CAST(end_date - start_date AS INTEGER) AS days_total,
       CAST((end_date - start_date) - ((${as_of} - start_date) - 1) AS INTEGER) AS days_remaining,
       CAST((${as_of} - start_date) - 1 AS VARCHAR) || ' de ' || CAST(end_date - start_date AS VARCHAR) AS day_label
FROM active
