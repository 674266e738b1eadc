-- contract_register_upsert: reference result in DuckDB SQL over the input tables.
WITH cfg_split AS (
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
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY landed_at DESC) AS rn FROM parsed) WHERE rn = 1
),
merged AS (
  SELECT coalesce(r.contract_id, f.contract_id) AS contract_id,
         f.contract_id IS NOT NULL AND (r.updated_at IS NULL OR f.landed_at >= r.updated_at) AS take,
         r.client AS r_client, r.tenant_id AS r_tenant, r.credit AS r_credit, r.start_date AS r_start,
         r.end_date AS r_end, r.ignore_flag AS r_flag, r.updated_at AS r_updated,
         f.client AS f_client, f.tenant_id AS f_tenant, f.credit AS f_credit, f.start_date AS f_start,
         f.end_date AS f_end, f.ignore_flag AS f_flag, f.landed_at AS f_landed
  FROM credit_contracts r FULL OUTER JOIN newest f ON r.contract_id = f.contract_id
)
SELECT contract_id,
       CASE WHEN take THEN f_client ELSE r_client END AS client,
       CASE WHEN take THEN f_tenant ELSE r_tenant END AS tenant_id,
       CASE WHEN take THEN f_credit ELSE r_credit END AS credit,
       CASE WHEN take THEN f_start ELSE r_start END AS start_date,
       CASE WHEN take THEN f_end ELSE r_end END AS end_date,
       CASE WHEN take THEN f_flag ELSE r_flag END AS ignore_flag,
       timezone('UTC', CASE WHEN take THEN f_landed ELSE r_updated END) AS updated_at
FROM merged
