-- contract_checks: reference result in DuckDB SQL over the input tables.
SELECT contract_id, 'empty_term' AS problem FROM credit_contracts WHERE end_date <= start_date
UNION ALL SELECT contract_id, 'zero_credit' FROM credit_contracts WHERE credit = 0
UNION ALL SELECT contract_id, 'flag_missing' FROM credit_contracts WHERE ignore_flag IS NULL
UNION ALL SELECT contract_id, 'flag_unclear' FROM credit_contracts
  WHERE ignore_flag IS NOT NULL AND ignore_flag NOT IN ('true', 'false')
