WITH latest AS (
  SELECT * FROM encounter_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, TOTAL_CLAIM_COST DESC,
                                                      PAYER_COVERAGE DESC,
      START DESC NULLS LAST, STOP DESC NULLS LAST, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
      PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST, CODE DESC NULLS LAST,
      DESCRIPTION DESC NULLS LAST, BASE_ENCOUNTER_COST DESC NULLS LAST, REASONCODE DESC NULLS LAST,
      REASONDESCRIPTION DESC NULLS LAST) = 1
),
b AS (SELECT Id, max(CAST(BIRTHDATE AS DATE)) AS birth_date FROM patient_extract
      WHERE delivery = (SELECT max(delivery) FROM patient_extract) AND Id IS NOT NULL
        AND regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL
      GROUP BY Id)
SELECT ENCOUNTERCLASS AS encounter_class,
       (floor((year(timezone('UTC', l.START)) - year(b.birth_date)) / 10) * 10)::BIGINT AS age_band,
       count(*)::BIGINT AS encounters
FROM latest l LEFT JOIN b ON l.PATIENT = b.Id GROUP BY 1, 2
