-- Rows and columns of every extract.
SELECT 'ed_attendances' AS "table", count(*) AS rows, 14 AS columns FROM ed_attendances
UNION ALL
SELECT 'inpatient_episodes' AS "table", count(*) AS rows, 19 AS columns FROM inpatient_episodes
UNION ALL
SELECT 'msk_referrals' AS "table", count(*) AS rows, 13 AS columns FROM msk_referrals
UNION ALL
SELECT 'observations' AS "table", count(*) AS rows, 8 AS columns FROM observations
UNION ALL
SELECT 'patients' AS "table", count(*) AS rows, 8 AS columns FROM patients
UNION ALL
SELECT 'practices' AS "table", count(*) AS rows, 6 AS columns FROM practices
