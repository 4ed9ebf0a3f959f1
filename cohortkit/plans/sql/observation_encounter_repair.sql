WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, CODE, DATE, PATIENT,
      ENCOUNTER NULLS FIRST) = 1
),
current_rows AS (
  SELECT * FROM encounter_extract
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST,
      PAYER_COVERAGE DESC NULLS LAST, START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST) = 1
)
SELECT r.message_id, r.PATIENT, r.DATE, e.Id AS encounter_id
FROM readings r LEFT JOIN current_rows e ON e.PATIENT = r.PATIENT AND r.DATE BETWEEN e.START AND e.STOP
WHERE r.ENCOUNTER IS NULL
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY e.START DESC NULLS LAST, e.Id DESC NULLS LAST) = 1
