WITH readings AS (
  SELECT * FROM observation_stream
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, VALUE NULLS FIRST, CODE, DATE, PATIENT) = 1
),
numeric_readings AS (
  SELECT message_id, PATIENT, DATE, CODE, CAST(VALUE AS DOUBLE) AS v FROM readings
  WHERE CODE IN ('VS-001', 'VS-002', 'VS-004', 'VS-005', 'VS-006') AND regexp_full_match(VALUE, '-?[0-9]+(\.[0-9]+)?')
),
limits(CODE, up_to, points) AS (
  VALUES ('VS-006', 8, 3), ('VS-006', 11, 1), ('VS-006', 20, 0), ('VS-006', 24, 2), ('VS-006', 1e300, 3),
         ('VS-005', 91, 3), ('VS-005', 93, 2), ('VS-005', 95, 1), ('VS-005', 1e300, 0),
         ('VS-002', 90, 3), ('VS-002', 100, 2), ('VS-002', 110, 1), ('VS-002', 219.9999999, 0), ('VS-002', 1e300, 3),
         ('VS-001', 40, 3), ('VS-001', 50, 1), ('VS-001', 90, 0), ('VS-001', 110, 1), ('VS-001', 130, 2), ('VS-001', 1e300, 3),
         ('VS-004', 35, 3), ('VS-004', 36, 1), ('VS-004', 38, 0), ('VS-004', 39, 1), ('VS-004', 1e300, 2)
),
scored AS (
  SELECT n.message_id, n.PATIENT, n.DATE, n.CODE, arg_min(l.points, l.up_to) AS points
  FROM numeric_readings n JOIN limits l ON l.CODE = n.CODE AND n.v <= l.up_to GROUP BY ALL
),
latest AS (
  SELECT r.message_id, r.PATIENT, r.DATE, s.points
  FROM scored r JOIN scored s ON s.PATIENT = r.PATIENT AND s.DATE BETWEEN r.DATE - INTERVAL 24 HOURS AND r.DATE
  QUALIFY row_number() OVER (PARTITION BY r.message_id, s.CODE ORDER BY s.DATE DESC, s.message_id DESC) = 1
)
SELECT message_id, PATIENT, DATE, sum(points)::INT AS score, count(*)::INT AS signs FROM latest GROUP BY 1, 2, 3
