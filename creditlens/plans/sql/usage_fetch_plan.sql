-- usage_fetch_plan: reference result in DuckDB SQL over the input tables.
WITH RECURSIVE periods AS (
  -- A period starting on day s ends on the earlier of the last day of the end
  -- month and the latest month end no later than s + 366 days.
  SELECT contract_id, tenant_id, start_date AS period_start, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(start_date + 366) = start_date + 366 THEN start_date + 366
                    ELSE CAST(date_trunc('month', start_date + 366) AS DATE) - 1 END) AS period_end
  FROM credit_contracts
  WHERE start_date < end_date AND ignore_flag IS DISTINCT FROM 'true'
  UNION ALL
  SELECT contract_id, tenant_id, period_end + 1, end_date,
         least(last_day(end_date),
               CASE WHEN last_day(period_end + 367) = period_end + 367 THEN period_end + 367
                    ELSE CAST(date_trunc('month', period_end + 367) AS DATE) - 1 END)
  FROM periods
  WHERE period_end + 1 < end_date
),
-- Every single day that a period needs, with the piece (period and month) it belongs to.
month_pieces AS (
  SELECT DISTINCT tenant_id, period_start, period_end, date_trunc('month', d) AS month,
         min(CAST(d AS DATE)) OVER piece AS first_day, max(CAST(d AS DATE)) OVER piece AS last_day
  FROM (SELECT *, unnest(generate_series(period_start, least(period_end, ${as_of} - 1), INTERVAL 1 DAY)) AS d FROM periods)
  WINDOW piece AS (PARTITION BY tenant_id, period_start, period_end, date_trunc('month', d))
),
day_pieces AS (
  SELECT DISTINCT tenant_id, DATE '0001-01-01' AS period_start, DATE '0001-01-01' AS period_end,
         CAST(d AS DATE) AS first_day, CAST(d AS DATE) AS last_day
  FROM credit_contracts,
       unnest(generate_series(date_trunc('month', ${as_of} - 1) - INTERVAL 2 MONTH,
                              date_trunc('month', ${as_of} - 1) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS days(d)
  WHERE ignore_flag IS DISTINCT FROM 'true'
),
pieces AS (
  SELECT 'MONTHLY' AS granularity, tenant_id, period_start, period_end, first_day, last_day FROM month_pieces
  UNION ALL
  SELECT 'DAILY', tenant_id, period_start, period_end, first_day, last_day FROM day_pieces
),
valid AS (
  SELECT tenant_id, granularity, timezone('UTC', range_start) AS range_start, timezone('UTC', range_end) AS range_end,
         timezone('UTC', fetched_at) AS fetched_at
  FROM usage_responses
  WHERE json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
),
missing AS (
  SELECT * FROM pieces p
  WHERE NOT EXISTS (
    SELECT 1 FROM valid r
    WHERE r.tenant_id = p.tenant_id AND r.granularity = p.granularity AND r.fetched_at >= p.last_day + 1
      AND CASE p.granularity
            WHEN 'MONTHLY' THEN CAST(r.range_start AS DATE) <= p.first_day AND CAST(r.range_end AS DATE) >= p.last_day
            ELSE r.range_start <= p.first_day AND r.range_end >= p.last_day + 1 END)
),
-- A run starts where the day before is not missing.
runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY granularity, tenant_id, period_start, period_end ORDER BY first_day) AS run
  FROM (SELECT *, CASE WHEN lag(last_day) OVER (PARTITION BY granularity, tenant_id, period_start, period_end ORDER BY first_day)
                            = first_day - 1 THEN 0 ELSE 1 END AS opens FROM missing)
)
SELECT DISTINCT tenant_id, granularity, min(first_day) AS first_day, max(last_day) AS last_day
FROM runs GROUP BY granularity, tenant_id, period_start, period_end, run
