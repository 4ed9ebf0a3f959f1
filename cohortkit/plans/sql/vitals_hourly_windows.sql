WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
r AS (SELECT PATIENT, CODE, CAST(VALUE AS DOUBLE) AS value, arrived_at,
             timezone('UTC', date_trunc('hour', timezone('UTC', DATE))) AS window_start
      FROM readings WHERE CATEGORY = 'vital-signs' AND regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?'))
SELECT PATIENT, CODE, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM r WHERE arrived_at <= window_start + INTERVAL 3 HOUR GROUP BY 1, 2, 3, 4
