WITH d AS (
  SELECT delivery, lag(delivery) OVER (ORDER BY delivery) AS prev, lead(delivery) OVER (ORDER BY delivery) AS nxt
  FROM (SELECT DISTINCT delivery FROM patient_extract)
), chosen AS (
  SELECT * FROM patient_extract WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, delivery ORDER BY BIRTHDATE DESC NULLS LAST,
      DEATHDATE DESC NULLS LAST, FIRST DESC NULLS LAST, LAST DESC NULLS LAST, GENDER DESC NULLS LAST,
      RACE DESC NULLS LAST, ETHNICITY DESC NULLS LAST, ZIP DESC NULLS LAST) = 1
),
c AS (SELECT Id, delivery, to_json([BIRTHDATE, DEATHDATE, FIRST, LAST, GENDER, RACE, ETHNICITY, ZIP]) AS t
      FROM chosen),
p AS (SELECT c.Id, d.nxt AS delivery, c.t FROM c JOIN d USING (delivery) WHERE d.nxt IS NOT NULL),
j AS (SELECT coalesce(c.delivery, p.delivery) AS delivery, c.t AS ct, p.t AS pt
      FROM c FULL JOIN p ON c.Id = p.Id AND c.delivery = p.delivery)
SELECT d.delivery, d.prev AS previous_delivery,
       count(*) FILTER (WHERE pt IS NULL AND ct IS NOT NULL)::BIGINT AS added,
       count(*) FILTER (WHERE ct IS NULL AND pt IS NOT NULL)::BIGINT AS removed,
       count(*) FILTER (WHERE ct IS NOT NULL AND pt IS NOT NULL AND ct <> pt)::BIGINT AS changed,
       count(*) FILTER (WHERE ct IS NOT NULL AND pt IS NOT NULL AND ct = pt)::BIGINT AS unchanged
FROM d LEFT JOIN j USING (delivery) GROUP BY d.delivery, d.prev
