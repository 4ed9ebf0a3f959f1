WITH loaded AS (
  SELECT Id AS patient_id, TRY_CAST(BIRTHDATE AS DATE) AS birth_date,
         FIRST || ' ' || LAST AS full_name, GENDER, RACE, source_file
  FROM patient_extract
  WHERE delivery = (SELECT max(delivery) FROM patient_extract)
    AND (BIRTHDATE IS NULL OR (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL))
)
SELECT GENDER, count(*)::BIGINT AS n, count(birth_date)::BIGINT AS dated,
       avg(2024 - year(birth_date)) AS average_age
FROM loaded GROUP BY GENDER
