WITH d AS (
  SELECT delivery, row_number() OVER (ORDER BY delivery) AS seq FROM (SELECT DISTINCT delivery FROM patient_extract)
), chosen AS (
  SELECT * FROM patient_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, delivery ORDER BY BIRTHDATE DESC NULLS LAST,
      DEATHDATE DESC NULLS LAST, FIRST DESC NULLS LAST, LAST DESC NULLS LAST, GENDER DESC NULLS LAST,
      RACE DESC NULLS LAST, ETHNICITY DESC NULLS LAST, ZIP DESC NULLS LAST) = 1
),
c AS (SELECT chosen.*, d.seq,
             to_json([BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP]) AS t
      FROM chosen JOIN d USING (delivery)),
r AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1 OR lag(t) OVER w <> t
                     THEN 1 ELSE 0 END AS nr
      FROM c WINDOW w AS (PARTITION BY Id ORDER BY seq)),
g AS (SELECT *, sum(nr) OVER (PARTITION BY Id ORDER BY seq) AS run FROM r),
v AS (SELECT Id, run, min(delivery) AS valid_from, max(seq) AS last_seq, any_value(BIRTHDATE) AS BIRTHDATE,
             any_value(DEATHDATE) AS DEATHDATE, any_value(FIRST) AS FIRST, any_value(LAST) AS LAST,
             any_value(GENDER) AS GENDER, any_value(RACE) AS RACE, any_value(ETHNICITY) AS ETHNICITY,
             any_value(ZIP) AS ZIP
      FROM g GROUP BY Id, run)
SELECT v.Id AS patient_id, v.valid_from, d.delivery AS valid_to, d.delivery IS NULL AS is_current,
       BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP
FROM v LEFT JOIN d ON d.seq = v.last_seq + 1
