WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
)
SELECT Id AS encounter_id, START AS start_ts, STOP AS stop_ts,
       CASE WHEN STOP IS NULL THEN 'no_stop' ELSE 'stop_before_start' END AS problem
FROM latest WHERE STOP IS NULL OR STOP < START
