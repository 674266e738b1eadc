-- contract_periods: reference result in DuckDB SQL over the input tables.
WITH RECURSIVE periods AS (
  -- A period starting on day s ends on the earlier of the last day of the end
  -- month and the latest month end no later than s + 366 days.
  SELECT contract_id, 1 AS period_no, start_date AS period_start, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(start_date + 366) = start_date + 366 THEN start_date + 366
                    ELSE CAST(date_trunc('month', start_date + 366) AS DATE) - 1 END) AS period_end
  FROM credit_contracts
  WHERE start_date < end_date
  UNION ALL
  SELECT contract_id, period_no + 1, period_end + 1, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(period_end + 367) = period_end + 367 THEN period_end + 367
                    ELSE CAST(date_trunc('month', period_end + 367) AS DATE) - 1 END)
  FROM periods
  WHERE period_end + 1 < end_date
)
SELECT contract_id, CAST(period_no AS INTEGER) AS period_no, period_start, period_end FROM periods
