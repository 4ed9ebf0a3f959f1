WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
copies AS (SELECT message_id, count(*) AS k FROM observation_stream GROUP BY 1),
r AS (SELECT CAST(timezone('UTC', DATE) AS DATE) AS day, epoch_us(arrived_at) - epoch_us(DATE) AS delay, k
      FROM readings JOIN copies USING (message_id))
SELECT day, count(*)::BIGINT AS readings, count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late,
       count(*) FILTER (WHERE delay > 86400000000)::BIGINT AS very_late,
       max(delay) / 1000000.0 AS max_delay_seconds, count(*) FILTER (WHERE k >= 2)::BIGINT AS redelivered
FROM r GROUP BY day
