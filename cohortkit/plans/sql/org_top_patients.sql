WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
c AS (SELECT ORGANIZATION AS organization_id, PATIENT AS patient_id, count(*)::BIGINT AS encounters
      FROM latest WHERE ORGANIZATION IS NOT NULL AND PATIENT IS NOT NULL GROUP BY 1, 2)
SELECT organization_id, CAST(rank AS INTEGER) AS rank, patient_id, encounters FROM (
  SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY encounters DESC, patient_id) AS rank
  FROM c) WHERE rank <= 5
