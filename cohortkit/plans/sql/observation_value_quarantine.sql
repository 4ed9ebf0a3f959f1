WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
)
SELECT message_id, CODE, VALUE, CASE WHEN VALUE IS NULL THEN 'null_value' ELSE 'not_numeric' END AS reason
FROM readings WHERE TYPE = 'numeric' AND (VALUE IS NULL OR NOT regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?'))
