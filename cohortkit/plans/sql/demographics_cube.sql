WITH loaded AS (
  SELECT Id AS patient_id, TRY_CAST(BIRTHDATE AS DATE) AS birth_date,
         FIRST || ' ' || LAST AS full_name, GENDER, RACE, source_file
  FROM patient_extract
  WHERE delivery = (SELECT max(delivery) FROM patient_extract)
    AND (BIRTHDATE IS NULL OR (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL))
)
SELECT GENDER, RACE, age_band, GROUPING(GENDER) = 1 AS gender_all, GROUPING(RACE) = 1 AS race_all,
       GROUPING(age_band) = 1 AS band_all, count(*)::BIGINT AS n
FROM (SELECT *, (floor((2024 - year(birth_date)) / 10) * 10)::BIGINT AS age_band FROM loaded)
GROUP BY CUBE (GENDER, RACE, age_band)
