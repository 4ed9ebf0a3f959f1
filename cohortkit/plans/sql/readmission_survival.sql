WITH current_rows AS (
  SELECT * FROM encounter_extract
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST,
      PAYER_COVERAGE DESC NULLS LAST, START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST,
      ORGANIZATION DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST) = 1
),
stays AS (
  SELECT * FROM current_rows WHERE ENCOUNTERCLASS = 'inpatient' AND START < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
followed AS (
  SELECT s.Id, s.ORGANIZATION, s.STOP, min(n.START) AS next_start
  FROM stays s LEFT JOIN stays n ON n.PATIENT = s.PATIENT AND n.Id <> s.Id AND n.START >= s.STOP
  WHERE s.STOP >= s.START AND s.STOP < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY ALL
),
lengths AS (
  SELECT ORGANIZATION, next_start IS NOT NULL AS again,
         (epoch_us(coalesce(next_start, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(STOP)) // 86400000000 AS day
  FROM followed
),
days AS (SELECT ORGANIZATION, day, count(*) AS readmitted FROM lengths WHERE again GROUP BY 1, 2),
risk AS (
  SELECT d.ORGANIZATION, d.day, d.readmitted, count(*) AS at_risk
  FROM days d JOIN lengths l ON l.ORGANIZATION IS NOT DISTINCT FROM d.ORGANIZATION AND l.day >= d.day
  GROUP BY ALL
)
SELECT ORGANIZATION AS organization_id, day::BIGINT AS day, at_risk::BIGINT AS at_risk, readmitted::BIGINT AS readmitted,
       product(1 - readmitted / at_risk) OVER (PARTITION BY ORGANIZATION ORDER BY day) AS share_out
FROM risk
