WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, CODE, DATE) = 1
),
numeric_readings AS (
  SELECT CODE, strftime(timezone('UTC', DATE), '%Y-%m') AS month, CAST(VALUE AS DOUBLE) AS value
  FROM readings WHERE regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?')
),
quartiles AS (
  SELECT CODE, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM numeric_readings GROUP BY 1
),
usual AS (SELECT CODE, q1 - 1.5 * (q3 - q1) AS usual_low, q3 + 1.5 * (q3 - q1) AS usual_high FROM quartiles)
SELECT CODE, month, count(*)::BIGINT AS readings,
       (count(*) FILTER (value < usual_low - 0.000001 OR value > usual_high + 0.000001))::BIGINT AS outside,
       outside / readings AS share_outside, usual_low, usual_high
FROM numeric_readings JOIN usual USING (CODE) GROUP BY CODE, month, usual_low, usual_high
