SELECT Id, FIRST, LAST, FIRST || ' ' || LAST AS full_name FROM patient_extract
WHERE delivery = (SELECT max(delivery) FROM patient_extract)
