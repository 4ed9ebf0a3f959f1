SELECT Id, BIRTHDATE,
       CASE WHEN regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(BIRTHDATE AS DATE) END
         AS birth_date
FROM patient_extract
