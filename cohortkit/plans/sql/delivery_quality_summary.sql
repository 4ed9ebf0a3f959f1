WITH d AS (
  SELECT delivery, lead(delivery) OVER (ORDER BY delivery) AS nxt
  FROM (SELECT DISTINCT delivery FROM patient_extract)
), r AS (
  SELECT delivery, count(*)::BIGINT AS rows, count(*) FILTER (WHERE Id IS NULL)::BIGINT AS null_ids,
         count(*) FILTER (WHERE BIRTHDATE IS NULL)::BIGINT AS null_birth_dates,
         count(*) FILTER (WHERE BIRTHDATE IS NOT NULL AND NOT (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL))::BIGINT AS bad_birth_dates,
         max(arrived_at) AS last_arrival
  FROM patient_extract GROUP BY delivery
), i AS (
  SELECT delivery, count(*)::BIGINT AS distinct_ids, count(*) FILTER (WHERE k >= 2)::BIGINT AS repeated_ids
  FROM (SELECT delivery, Id, count(*) AS k FROM patient_extract WHERE Id IS NOT NULL GROUP BY ALL)
  GROUP BY delivery
), f AS (
  SELECT p.delivery, count(*)::BIGINT AS files,
         count(*) FILTER (WHERE d.nxt IS NOT NULL
                          AND p.a >= timezone('UTC', CAST(d.nxt AS DATE)::TIMESTAMP))::BIGINT AS late_files
  FROM (SELECT delivery, source_file, max(arrived_at) AS a FROM patient_extract GROUP BY ALL) p
  JOIN d USING (delivery) GROUP BY p.delivery
)
SELECT r.delivery, rows, files, null_ids, coalesce(distinct_ids, 0)::BIGINT AS distinct_ids,
       coalesce(repeated_ids, 0)::BIGINT AS repeated_ids, null_birth_dates, bad_birth_dates, late_files,
       last_arrival
FROM r JOIN f USING (delivery) LEFT JOIN i USING (delivery)
