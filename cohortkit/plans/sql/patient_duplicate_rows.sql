SELECT Id, BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP, delivery, source_file,
       arrived_at, count(*)::BIGINT AS n
FROM patient_extract GROUP BY ALL HAVING count(*) > 1
