-- spend_spikes: reference result in DuckDB SQL over the input tables.
WITH lines AS (
  SELECT DISTINCT ON (line_id) tenant_id, CAST(timezone('UTC', usage_ts) AS DATE) AS day, amount, service
  FROM cost_lines
),
days AS (
  SELECT tenant_id, day, sum(amount) AS amount FROM lines WHERE amount IS NOT NULL GROUP BY ALL
),
-- Every day beside each earlier day of its history.
history AS (
  SELECT d.tenant_id, d.day, CAST(sum(h.amount) AS DOUBLE) / count(*) AS expected
  FROM days d JOIN days h ON h.tenant_id = d.tenant_id AND dayofweek(h.day) = dayofweek(d.day)
   AND h.day < date_trunc('month', d.day - 1) AND h.day >= date_trunc('month', d.day - 1) - INTERVAL 2 MONTH
  GROUP BY ALL
),
services AS (
  SELECT tenant_id, day, service, sum(amount) AS amount,
         row_number() OVER (PARTITION BY tenant_id, day ORDER BY sum(amount) DESC, service NULLS LAST) AS place
  FROM lines WHERE amount IS NOT NULL GROUP BY tenant_id, day, service
)
SELECT tenant_id, day, CAST(d.amount AS DECIMAL(28,6)) AS computed_amount, expected, service,
       CAST(s.amount AS DECIMAL(28,6)) AS service_amount
FROM days d JOIN history USING (tenant_id, day) JOIN services s USING (tenant_id, day)
WHERE place = 1 AND expected > 0 AND CAST(d.amount AS DOUBLE) > ${factor} * expected
