WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
c AS (SELECT o.STATE, l.ORGANIZATION AS organization_id, count(*)::BIGINT AS encounters
      FROM latest l JOIN organizations o ON l.ORGANIZATION = o.Id GROUP BY 1, 2)
SELECT STATE, organization_id, encounters, encounters / sum(encounters) OVER (PARTITION BY STATE) AS share,
       CAST(row_number() OVER (PARTITION BY STATE ORDER BY encounters DESC, organization_id) AS INTEGER) AS rank
FROM c
