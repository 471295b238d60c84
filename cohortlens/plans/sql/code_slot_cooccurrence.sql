WITH records AS (
  SELECT 'ed_attendances' AS "table", 'Diagnosis' AS "group", list_distinct([Diagnosis_1, Diagnosis_2, Diagnosis_3]) AS codes FROM (SELECT DISTINCT * FROM ed_attendances)
  UNION ALL
  SELECT 'inpatient_episodes', 'Diagnosis', list_distinct([Diagnosis_1, Diagnosis_2, Diagnosis_3, Diagnosis_4]) FROM (SELECT DISTINCT * FROM inpatient_episodes)
  UNION ALL
  SELECT 'inpatient_episodes', 'Procedure', list_distinct([Procedure_1, Procedure_2, Procedure_3]) FROM (SELECT DISTINCT * FROM inpatient_episodes)
  UNION ALL
  SELECT 'msk_referrals', 'Diagnosis', list_distinct([Diagnosis_1, Diagnosis_2, Diagnosis_3]) FROM (SELECT DISTINCT * FROM msk_referrals)
), numbered AS (
  SELECT row_number() OVER () AS record, * FROM records
), filled AS (
  SELECT record, "table", "group", unnest(codes) AS code FROM numbered
), alone AS (
  SELECT "table", "group", code, count(*) AS n FROM filled GROUP BY ALL
), pairs AS (
  SELECT a."table", a."group", a.code AS left_code, b.code AS right_code, count(*) AS records_n
  FROM filled a JOIN filled b ON a.record = b.record AND a.code < b.code GROUP BY ALL
)
SELECT p."table", p."group", left_code, right_code, records_n, l.n AS left_records_n, r.n AS right_records_n, records_n / (l.n + r.n - records_n) AS jaccard
FROM pairs p
JOIN alone l ON l."table" = p."table" AND l."group" = p."group" AND l.code = left_code
JOIN alone r ON r."table" = p."table" AND r."group" = p."group" AND r.code = right_code
