WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, DATE NULLS FIRST,
      PATIENT NULLS FIRST, ENCOUNTER NULLS FIRST, CATEGORY NULLS FIRST, CODE NULLS FIRST,
      DESCRIPTION NULLS FIRST, UNITS NULLS FIRST, TYPE NULLS FIRST) = 1
),
e AS (SELECT * FROM encounter_extract WHERE Id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                          PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1)
SELECT r.message_id, r.PATIENT, r.CODE, r.DATE, r.ENCOUNTER, e.ENCOUNTERCLASS AS encounter_class,
       e.ORGANIZATION AS organization_id, o.STATE
FROM readings r LEFT JOIN e ON r.ENCOUNTER = e.Id LEFT JOIN organizations o ON e.ORGANIZATION = o.Id
