WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
)
SELECT CASE GROUPING(o.STATE, o.CITY, l.ORGANIZATION) WHEN 0 THEN 'organization' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       o.STATE, o.CITY, l.ORGANIZATION AS organization_id, count(*)::BIGINT AS encounters,
       sum(l.TOTAL_CLAIM_COST) AS total_claim_cost, sum(l.PAYER_COVERAGE) AS payer_coverage
FROM latest l JOIN organizations o ON l.ORGANIZATION = o.Id
GROUP BY ROLLUP (o.STATE, o.CITY, l.ORGANIZATION)
