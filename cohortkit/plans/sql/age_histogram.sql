WITH loaded AS (
  SELECT Id AS patient_id, TRY_CAST(BIRTHDATE AS DATE) AS birth_date,
         FIRST || ' ' || LAST AS full_name, GENDER, RACE, source_file
  FROM patient_extract
  WHERE delivery = (SELECT max(delivery) FROM patient_extract)
    AND (BIRTHDATE IS NULL OR (regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND TRY_CAST(BIRTHDATE AS DATE) IS NOT NULL))
),
ages AS (SELECT RACE, (2024 - year(birth_date))::BIGINT AS age FROM loaded WHERE birth_date IS NOT NULL),
mm AS (SELECT min(age) AS lo, max(age) AS hi FROM ages),
widths AS (SELECT (m * pow(10, k))::BIGINT AS w FROM range(0, 18) t(k), (VALUES (1), (2), (5)) v(m)),
bw AS (SELECT min(w) AS w FROM widths, mm WHERE floor(hi / w) - floor(lo / w) + 1 <= 20)
SELECT (floor(age / w) * w)::BIGINT AS bin_start, (floor(age / w) * w + w)::BIGINT AS bin_end,
       count(*)::BIGINT AS n
FROM ages, bw GROUP BY 1, 2
