WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
)
SELECT PATIENT, CODE, DATE, VALUE, UNITS, message_id FROM readings
QUALIFY row_number() OVER (PARTITION BY PATIENT, CODE ORDER BY DATE DESC, message_id DESC) = 1
