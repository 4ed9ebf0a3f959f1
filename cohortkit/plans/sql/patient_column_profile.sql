WITH u AS (
  SELECT 'Id' AS column_name, Id AS value FROM patient_extract
  UNION ALL SELECT 'BIRTHDATE' AS column_name, BIRTHDATE AS value FROM patient_extract
  UNION ALL SELECT 'DEATHDATE' AS column_name, DEATHDATE AS value FROM patient_extract
  UNION ALL SELECT 'FIRST' AS column_name, FIRST AS value FROM patient_extract
  UNION ALL SELECT 'LAST' AS column_name, LAST AS value FROM patient_extract
  UNION ALL SELECT 'GENDER' AS column_name, GENDER AS value FROM patient_extract
  UNION ALL SELECT 'RACE' AS column_name, RACE AS value FROM patient_extract
  UNION ALL SELECT 'ETHNICITY' AS column_name, ETHNICITY AS value FROM patient_extract
  UNION ALL SELECT 'ZIP' AS column_name, ZIP AS value FROM patient_extract
)
SELECT column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '\s*'))::BIGINT AS blanks,
       count(DISTINCT value)::BIGINT AS distinct_values, min(length(value))::INTEGER AS min_length,
       max(length(value))::INTEGER AS max_length
FROM u GROUP BY column_name
