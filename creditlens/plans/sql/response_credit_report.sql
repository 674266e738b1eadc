-- response_credit_report: reference result in DuckDB SQL over the input tables.
WITH RECURSIVE cfg_split AS (
  SELECT file_name, landed_at,
         string_split(regexp_replace(coalesce(body, ''), '\r\n|\r', chr(10), 'g'), chr(10)) AS arr
  FROM contract_files
  WHERE starts_with(file_name, 'config_')
),
cfg_lines AS (
  SELECT file_name, unnest(arr) AS line, generate_subscripts(arr, 1) AS n FROM cfg_split
),
cfg_meaningful AS (
  SELECT file_name, line, trim(line) AS t, row_number() OVER (PARTITION BY file_name ORDER BY n) AS k
  FROM cfg_lines
  WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#') AND NOT starts_with(trim(line), ';')
),
cfg_kv AS (
  SELECT file_name,
         lower(trim(regexp_extract(line, '^([^=:]*)[=:]', 1))) AS key,
         trim(regexp_extract(line, '^[^=:]*[=:](.*)$', 1)) AS value,
         regexp_matches(line, '[=:]') AS has_sep
  FROM cfg_meaningful
  WHERE NOT regexp_full_match(t, '\[.*\]')
),
cfg_fields AS (
  SELECT f.file_name, f.landed_at,
         coalesce(h.first_line, '') = '[DEFAULT]' AS has_header,
         coalesce(h.n_sections, 0) AS n_sections,
         coalesce(kv.bad_line, false) AS bad_line,
         coalesce(kv.n, 0) AS n_keys, coalesce(kv.nd, 0) AS n_distinct,
         kv.tenancy, kv.cliente, kv.credito, kv.inicio, kv.fim, kv.ignore_value
  FROM cfg_split f
  LEFT JOIN (
    SELECT file_name, max(CASE WHEN k = 1 THEN t END) AS first_line,
           count(*) FILTER (WHERE regexp_full_match(t, '\[.*\]')) AS n_sections
    FROM cfg_meaningful GROUP BY file_name
  ) h USING (file_name)
  LEFT JOIN (
    SELECT file_name, count(*) AS n, count(DISTINCT key) AS nd,
           bool_or(NOT has_sep OR key = '') AS bad_line,
           max(value) FILTER (WHERE key = 'tenancy') AS tenancy,
           max(value) FILTER (WHERE key = 'cliente') AS cliente,
           max(value) FILTER (WHERE key = 'credito') AS credito,
           max(value) FILTER (WHERE key = 'inicio_contrato') AS inicio,
           max(value) FILTER (WHERE key = 'fim_contrato') AS fim,
           max(value) FILTER (WHERE key = 'ignore') AS ignore_value
    FROM cfg_kv GROUP BY file_name
  ) kv USING (file_name)
),
cfg_checked AS (
  SELECT *, concat_ws('; ',
      CASE WHEN NOT has_header THEN 'missing [DEFAULT] header' END,
      CASE WHEN n_sections > 1 THEN 'more than one section' END,
      CASE WHEN bad_line THEN 'line without key and value' END,
      CASE WHEN n_keys <> n_distinct THEN 'duplicate key' END,
      CASE WHEN tenancy IS NULL THEN 'missing tenancy' END,
      CASE WHEN cliente IS NULL THEN 'missing cliente' END,
      CASE WHEN credito IS NULL THEN 'missing credito' END,
      CASE WHEN inicio IS NULL THEN 'missing inicio_contrato' END,
      CASE WHEN fim IS NULL THEN 'missing fim_contrato' END,
      CASE WHEN tenancy = '' THEN 'empty tenancy' END,
      CASE WHEN cliente = '' THEN 'empty cliente' END,
      CASE WHEN credito IS NOT NULL AND NOT regexp_full_match(credito, '[+-]?\d{1,16}(\.\d{1,2})?') THEN 'invalid credito' END,
      CASE WHEN inicio IS NOT NULL AND NOT (regexp_full_match(inicio, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
           AND try_strptime(inicio, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL) THEN 'invalid inicio_contrato' END,
      CASE WHEN fim IS NOT NULL AND NOT (regexp_full_match(fim, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
           AND try_strptime(fim, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL) THEN 'invalid fim_contrato' END
    ) AS reason
  FROM cfg_fields
),
parsed AS (
  SELECT file_name AS contract_id, cliente AS client, tenancy AS tenant_id,
         CAST(credito AS DECIMAL(18,2)) AS credit,
         CAST(try_strptime(inicio, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS start_date,
         CAST(try_strptime(fim, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS end_date,
         ignore_value AS ignore_flag, landed_at
  FROM cfg_checked WHERE reason = ''
),
credit_contracts AS (
  SELECT contract_id, client, tenant_id, credit, start_date, end_date, ignore_flag, landed_at AS updated_at FROM parsed
),
periods AS (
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
),
active AS (
  SELECT * FROM credit_contracts WHERE ignore_flag IS DISTINCT FROM 'true'
),
covered AS (
  SELECT a.contract_id, a.tenant_id, a.start_date, max(p.period_end) AS covered_end
  FROM active a JOIN periods p USING (contract_id)
  GROUP BY a.contract_id, a.tenant_id, a.start_date
),
items AS (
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
monthly AS (
  SELECT c.contract_id, b.time_usage_started, b.computed_amount
  FROM covered c JOIN buckets b USING (tenant_id)
  WHERE b.granularity = 'MONTHLY' AND b.computed_amount IS NOT NULL
    AND date_trunc('month', b.time_usage_started) BETWEEN date_trunc('month', c.start_date) AND date_trunc('month', c.covered_end)
),
bounds AS (
  SELECT CAST(CAST(date_trunc('month', ${as_of} - 1) AS DATE) - INTERVAL 2 MONTH AS DATE) AS lo,
         CAST(date_trunc('month', ${as_of} - 1) AS DATE) AS hi
),
history AS (
  SELECT a.contract_id, a.end_date, CAST(u.time_usage_started AS DATE) AS d, u.computed_amount AS amount
  FROM active a JOIN buckets u USING (tenant_id) CROSS JOIN bounds b
  WHERE u.granularity = 'DAILY' AND u.computed_amount IS NOT NULL
    AND u.time_usage_started >= b.lo AND u.time_usage_started < b.hi
),
profile AS (
  SELECT contract_id, end_date, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_no,
         CAST(CAST(sum(amount) AS VARCHAR) AS DOUBLE) / count(*) AS mean_amount
  FROM history
  GROUP BY contract_id, end_date, dayofweek(d) + 1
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
),
detail AS (
  SELECT p.contract_id, p.weekday_no, list_extract(['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'], p.weekday_no) AS weekday,
         p.mean_amount, r.day_count, p.mean_amount * r.day_count AS forecast_amount
  FROM profile p JOIN remaining r USING (contract_id, weekday_no)
),
stats AS (
  SELECT a.contract_id, a.client,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) AS credit,
         coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS consumed,
         CAST(CAST(a.credit AS VARCHAR) AS DOUBLE) - coalesce(CAST(CAST(m.consumed AS VARCHAR) AS DOUBLE), 0.0) AS balance,
         CAST((${as_of} - a.start_date) - 1 AS INTEGER) AS days_elapsed,
         CAST(a.end_date - a.start_date AS INTEGER) AS days_total,
         coalesce(f.forecast, 0.0) AS forecast
  FROM active a
  LEFT JOIN (SELECT contract_id, sum(computed_amount) AS consumed FROM monthly GROUP BY contract_id) m USING (contract_id)
  LEFT JOIN (SELECT contract_id, sum(forecast_amount ORDER BY weekday_no) AS forecast FROM detail GROUP BY contract_id) f USING (contract_id)
), surplus AS (
  SELECT *, balance - forecast AS surplus,
         CASE WHEN credit <> 0 THEN (balance - forecast) / credit * 100 END AS surplus_pct
  FROM stats
)
SELECT contract_id, client, credit, consumed, balance,
       CAST(days_elapsed AS VARCHAR) || ' de ' || CAST(days_total AS VARCHAR) AS day_label,
       CAST(days_total - days_elapsed AS INTEGER) AS days_remaining,
       forecast, surplus,
       CASE WHEN surplus_pct IS NOT NULL THEN printf('%.2f', surplus_pct) || '%' END AS surplus_pct_label
FROM surplus
