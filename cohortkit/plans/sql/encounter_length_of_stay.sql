WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
s AS (SELECT ENCOUNTERCLASS, (epoch_us(STOP) - epoch_us(START)) / 60000000.0 AS minutes
      FROM latest WHERE STOP IS NOT NULL AND STOP >= START)
SELECT ENCOUNTERCLASS AS encounter_class, count(*)::BIGINT AS encounters, avg(minutes) AS avg_minutes,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       quantile_disc(minutes, 0.5) AS median_minutes
FROM s GROUP BY 1
