WITH months AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', START)) AS m FROM encounter_extract
),
grid AS (
  SELECT m, a::INT AS a, timezone('UTC', m + to_months((a + 1)::INT)) AS known_before
  FROM months, (SELECT timezone('UTC', max(ingested_at)) AS last FROM encounter_extract),
       unnest(range(0, datediff('month', m, last) + 1)) AS t(a)
),
moments AS (SELECT DISTINCT known_before FROM grid),
known AS (
  SELECT known_before, date_trunc('month', timezone('UTC', START)) AS m, TOTAL_CLAIM_COST
  FROM moments JOIN encounter_extract ON ingested_at < known_before
  QUALIFY row_number() OVER (PARTITION BY known_before, Id
      ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST, START DESC) = 1
),
sums AS (SELECT known_before, m, count(*) AS n, sum(TOTAL_CLAIM_COST) AS cost FROM known GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS care_month, a AS age_months, coalesce(n, 0)::BIGINT AS encounters,
       coalesce(cost, 0)::DOUBLE AS total_claim_cost
FROM grid LEFT JOIN sums USING (known_before, m)
