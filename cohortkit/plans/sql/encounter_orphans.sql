WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
kp AS (SELECT DISTINCT Id FROM patient_extract WHERE Id IS NOT NULL)
SELECT l.Id AS encounter_id, l.PATIENT AS patient_id, l.ORGANIZATION AS organization_id,
       l.PATIENT IS NULL OR l.PATIENT NOT IN (SELECT Id FROM kp) AS missing_patient,
       l.ORGANIZATION IS NULL OR l.ORGANIZATION NOT IN (SELECT Id FROM organizations) AS missing_organization
FROM latest l
WHERE l.PATIENT IS NULL OR l.PATIENT NOT IN (SELECT Id FROM kp)
   OR l.ORGANIZATION IS NULL OR l.ORGANIZATION NOT IN (SELECT Id FROM organizations)
