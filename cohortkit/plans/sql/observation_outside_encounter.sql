WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
), e AS (
  SELECT Id, START, STOP FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC) = 1
)
SELECT r.message_id, r.PATIENT, r.ENCOUNTER, r.CODE, r.DATE, e.START AS start_ts, e.STOP AS stop_ts,
       CASE WHEN r.DATE < e.START THEN 'before_start' ELSE 'after_stop' END AS problem,
       CASE WHEN r.DATE < e.START THEN epoch_us(e.START) - epoch_us(r.DATE)
            ELSE epoch_us(r.DATE) - epoch_us(e.STOP) END / 60000000.0 AS minutes_outside
FROM readings r JOIN e ON r.ENCOUNTER = e.Id
WHERE r.DATE < e.START OR (e.STOP IS NOT NULL AND r.DATE > e.STOP)
