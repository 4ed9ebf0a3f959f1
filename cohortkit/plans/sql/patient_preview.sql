WITH loaded AS (
  SELECT Id AS patient_id, TRY_CAST(BIRTHDATE AS DATE) AS birth_date,
         FIRST || ' ' || LAST AS full_name, GENDER, RACE, source_file
  FROM patient_extract
  WHERE delivery = (SELECT max(delivery) FROM patient_extract)
    AND (BIRTHDATE IS NULL OR (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL))
)
SELECT patient_id, birth_date, full_name, GENDER, RACE, (2024 - year(birth_date))::BIGINT AS age
FROM loaded
ORDER BY patient_id NULLS LAST, birth_date NULLS LAST, full_name NULLS LAST, GENDER NULLS LAST,
         RACE NULLS LAST
LIMIT 100
