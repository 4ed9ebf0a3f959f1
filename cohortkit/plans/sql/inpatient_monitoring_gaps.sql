WITH current_rows AS (
  SELECT * FROM encounter_extract
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST,
      PAYER_COVERAGE DESC NULLS LAST, START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST,
      ENCOUNTERCLASS DESC NULLS LAST) = 1
),
stays AS (
  SELECT * FROM current_rows
  WHERE ENCOUNTERCLASS = 'inpatient' AND year(timezone('UTC', START)) = 2024 AND STOP >= START
),
cuts AS (
  SELECT Id, PATIENT, START AS moment FROM stays
  UNION SELECT Id, PATIENT, STOP FROM stays
  UNION SELECT s.Id, s.PATIENT, o.DATE FROM stays s JOIN observation_stream o
    ON o.PATIENT = s.PATIENT AND o.DATE BETWEEN s.START AND s.STOP
),
periods AS (
  SELECT Id AS encounter_id, PATIENT AS patient_id, lag(moment) OVER (PARTITION BY Id ORDER BY moment) AS gap_start, moment AS gap_end
  FROM cuts
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS hours
FROM periods WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
