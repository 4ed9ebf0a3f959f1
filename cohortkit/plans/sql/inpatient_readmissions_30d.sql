WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
s AS (SELECT PATIENT, Id, START, STOP,
             lag(Id) OVER (PARTITION BY PATIENT ORDER BY START, Id) AS prev_id,
             lag(STOP) OVER (PARTITION BY PATIENT ORDER BY START, Id) AS prev_stop
      FROM latest WHERE ENCOUNTERCLASS = 'inpatient' AND PATIENT IS NOT NULL AND STOP IS NOT NULL
        AND STOP >= START)
SELECT PATIENT AS patient_id, Id AS encounter_id, prev_id AS previous_encounter_id,
       (epoch_us(START) - epoch_us(prev_stop)) / 86400000000.0 AS days_between
FROM s WHERE prev_stop IS NOT NULL AND START >= prev_stop
  AND epoch_us(START) - epoch_us(prev_stop) <= 720 * 3600000000
