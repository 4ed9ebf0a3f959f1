WITH RECURSIVE current_rows AS (
  SELECT * FROM encounter_extract
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST,
      PAYER_COVERAGE DESC NULLS LAST, START DESC NULLS LAST, PATIENT DESC NULLS LAST, REASONCODE DESC NULLS LAST) = 1
),
onsets AS (
  SELECT PATIENT, REASONCODE, min(START) AS onset FROM current_rows WHERE REASONCODE IS NOT NULL GROUP BY 1, 2
),
paths AS (
  SELECT PATIENT, REASONCODE AS pathway, 1 AS length, onset FROM onsets
  UNION ALL
  SELECT p.PATIENT, p.pathway || ' > ' || o.REASONCODE, p.length + 1, o.onset
  FROM paths p JOIN onsets o ON o.PATIENT = p.PATIENT AND o.onset > p.onset
)
SELECT pathway, length::INT AS length, count(*)::BIGINT AS patients FROM paths WHERE length > 1 GROUP BY 1, 2
HAVING count(*) >= 5 AND count(*) >= 0.01 * (SELECT count(DISTINCT PATIENT) FROM onsets)
