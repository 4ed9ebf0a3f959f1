SELECT Id AS patient_id, delivery, source_file, BIRTHDATE FROM patient_extract
WHERE BIRTHDATE IS NOT NULL AND NOT (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL)
