WITH current_rows AS (
  SELECT * FROM encounter_extract
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC NULLS LAST,
      PAYER_COVERAGE DESC NULLS LAST, PAYER DESC NULLS LAST, START DESC NULLS LAST) = 1
)
SELECT e.PAYER AS payer_id, p.NAME AS payer_name, year(timezone('UTC', e.START))::INT AS year,
       count(*)::BIGINT AS encounters, sum(e.TOTAL_CLAIM_COST) AS total_claim_cost, sum(e.PAYER_COVERAGE) AS payer_coverage
FROM current_rows e LEFT JOIN payers p ON p.Id = e.PAYER
GROUP BY 1, 2, 3
