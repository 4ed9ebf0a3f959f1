WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
ranges(CODE, lo, hi) AS (VALUES ('VS-001', 40.0, 130.0), ('VS-002', 80.0, 180.0), ('VS-004', 35.0, 39.5),
                                ('VS-005', 88.0, 100.0)),
r AS (SELECT message_id, PATIENT, CODE, DATE, CAST(VALUE AS DOUBLE) AS value, lo, hi
      FROM readings JOIN ranges USING (CODE) WHERE regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?'))
SELECT message_id, PATIENT, CODE, DATE, value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS alert
FROM r WHERE value < lo OR value > hi
