WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
r AS (SELECT CODE, CAST(timezone('UTC', DATE) AS DATE) AS day,
             CASE WHEN regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?') THEN CAST(VALUE AS DOUBLE) END AS value FROM readings)
SELECT CODE, day, count(*)::BIGINT AS readings, count(value)::BIGINT AS numeric_readings,
       avg(value) AS avg_value, stddev_samp(value) AS stddev_value
FROM r GROUP BY 1, 2
