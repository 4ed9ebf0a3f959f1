SELECT Id AS patient_id, BIRTHDATE AS birth_date_text, FIRST AS first_name, LAST AS last_name, GENDER, RACE
FROM patient_extract WHERE delivery = (SELECT max(delivery) FROM patient_extract)
