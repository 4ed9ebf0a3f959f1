WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
s AS (SELECT PATIENT, Id, START, STOP FROM latest WHERE PATIENT IS NOT NULL AND STOP IS NOT NULL AND STOP > START)
SELECT a.PATIENT AS patient_id, a.Id AS id_a, b.Id AS id_b,
       (epoch_us(least(a.STOP, b.STOP)) - epoch_us(greatest(a.START, b.START))) / 60000000.0 AS overlap_minutes
FROM s a JOIN s b ON a.PATIENT = b.PATIENT AND a.Id < b.Id AND a.START < b.STOP AND b.START < a.STOP
