SELECT Id AS patient_id, delivery, count(*)::BIGINT AS n_rows,
       count(DISTINCT to_json([BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP]))::BIGINT
         AS n_versions
FROM patient_extract WHERE Id IS NOT NULL GROUP BY Id, delivery
HAVING count(DISTINCT to_json([BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP])) >= 2
