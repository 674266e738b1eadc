-- remaining_weekdays: reference result in DuckDB SQL over the input tables.
WITH active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
),
remaining AS (
  SELECT a.contract_id, w.weekday_no,
         CAST(count(x.d) AS BIGINT) AS day_count
  FROM active a
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS weekday_no FROM range(1, 8)) w
  LEFT JOIN (
    SELECT contract_id, CAST(unnest(generate_series(CAST(${as_of} AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM active
  ) x ON x.contract_id = a.contract_id AND dayofweek(x.d) + 1 = w.weekday_no
  GROUP BY a.contract_id, w.weekday_no
)
SELECT contract_id, weekday_no, list_extract(['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'], weekday_no) AS weekday, day_count FROM remaining
