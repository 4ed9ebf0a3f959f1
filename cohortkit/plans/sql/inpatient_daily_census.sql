WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
s AS (SELECT ORGANIZATION, START, STOP FROM latest
      WHERE ENCOUNTERCLASS = 'inpatient' AND ORGANIZATION IS NOT NULL AND STOP IS NOT NULL AND STOP >= START),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT ORGANIZATION AS organization_id, day, count(*)::BIGINT AS in_house
FROM s JOIN days ON s.START < timezone('UTC', (day + 1)::TIMESTAMP) AND s.STOP >= timezone('UTC', day::TIMESTAMP)
GROUP BY 1, 2
