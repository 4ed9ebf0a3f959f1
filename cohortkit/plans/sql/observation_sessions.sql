WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
g AS (SELECT PATIENT, DATE, CODE,
             CASE WHEN lag(DATE) OVER (PARTITION BY PATIENT ORDER BY DATE) IS NULL
                    OR epoch_us(DATE) - epoch_us(lag(DATE) OVER (PARTITION BY PATIENT ORDER BY DATE)) > 1800000000
                  THEN 1 ELSE 0 END AS s
      FROM readings),
n AS (SELECT *, sum(s) OVER (PARTITION BY PATIENT ORDER BY DATE ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT PATIENT, min(DATE) AS session_start, max(DATE) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS n, count(DISTINCT CODE)::BIGINT AS codes
FROM n GROUP BY PATIENT, sid
