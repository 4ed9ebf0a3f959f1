WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
r AS (SELECT PATIENT, CAST(VALUE AS DOUBLE) AS value, arrived_at,
             timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', DATE))) AS b
      FROM readings WHERE CODE = 'VS-001' AND regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?')),
w AS (SELECT PATIENT, value, arrived_at, b - INTERVAL (15 * k) MINUTE AS window_start
      FROM r, range(0, 4) t(k))
SELECT PATIENT, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*)::BIGINT AS n,
       avg(value) AS avg_value
FROM w WHERE arrived_at <= window_start + INTERVAL 180 MINUTE GROUP BY 1, 2, 3
