WITH z AS (
  SELECT ZIP, count(DISTINCT Id)::BIGINT AS patients FROM patient_extract
  WHERE delivery = (SELECT max(delivery) FROM patient_extract) AND Id IS NOT NULL AND ZIP IS NOT NULL
  GROUP BY ZIP
)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, ZIP) AS INTEGER) AS rank, ZIP, patients
FROM z ORDER BY patients DESC, ZIP LIMIT 10
