SELECT Id AS encounter_id, START AS start_ts, STOP AS stop_ts, PATIENT AS patient_id,
       ORGANIZATION AS organization_id, PROVIDER AS provider_id, PAYER AS payer_id,
       ENCOUNTERCLASS AS encounter_class, CODE AS code, DESCRIPTION AS description,
       BASE_ENCOUNTER_COST AS base_cost, TOTAL_CLAIM_COST AS total_claim_cost,
       PAYER_COVERAGE AS payer_coverage, REASONCODE AS reason_code, REASONDESCRIPTION AS reason_description,
       ingested_at
FROM encounter_extract
WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND NOT coalesce(STOP < START, false)
