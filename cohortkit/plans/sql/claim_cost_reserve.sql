WITH counted AS (SELECT * FROM encounter_extract WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
months AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', START)) AS m FROM counted
  WHERE START < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
grid AS (
  SELECT m, a::INT AS a, timezone('UTC', m + to_months((a + 1)::INT)) AS known_before,
         datediff('month', m, TIMESTAMP '2024-12-01') AS age
  FROM months, unnest(range(0, datediff('month', m, TIMESTAMP '2024-12-01') + 1)) AS t(a)
),
moments AS (SELECT DISTINCT known_before FROM grid),
latest AS (
  SELECT known_before, date_trunc('month', timezone('UTC', START)) AS m, TOTAL_CLAIM_COST
  FROM moments JOIN counted ON ingested_at < known_before
  QUALIFY row_number() OVER (PARTITION BY known_before, Id
      ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST, START DESC) = 1
),
sums AS (SELECT known_before, m, sum(TOTAL_CLAIM_COST) AS cost FROM latest GROUP BY 1, 2),
known AS (SELECT m, a, age, coalesce(cost, 0) AS cost FROM grid LEFT JOIN sums USING (known_before, m)),
growth AS (
  SELECT s.a, CASE WHEN sum(s.cost) = 0 THEN 1 ELSE sum(l.cost) / sum(s.cost) END AS g
  FROM known s JOIN known l ON l.m = s.m AND l.a = s.a + 1 GROUP BY 1
)
SELECT strftime(m, '%Y-%m') AS care_month, cost AS reported_cost,
       cost * coalesce((SELECT product(g) FROM growth WHERE growth.a >= known.age), 1) AS expected_cost
FROM known WHERE a = age
