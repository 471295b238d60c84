-- Shared patients between every pair of tables through their patient keys.
WITH ids AS (
  SELECT DISTINCT 'ed_attendances' AS t, 'PatientHash' AS k, PatientHash AS v FROM ed_attendances WHERE PatientHash IS NOT NULL
  UNION ALL SELECT DISTINCT 'inpatient_episodes', 'PatientHash', PatientHash FROM inpatient_episodes WHERE PatientHash IS NOT NULL
  UNION ALL SELECT DISTINCT 'msk_referrals', 'PatientHash', PatientHash FROM msk_referrals WHERE PatientHash IS NOT NULL
  UNION ALL SELECT DISTINCT 'observations', 'PatientHash', PatientHash FROM observations WHERE PatientHash IS NOT NULL
  UNION ALL SELECT DISTINCT 'patients', 'PatientHash', PatientHash FROM patients WHERE PatientHash IS NOT NULL
  UNION ALL SELECT DISTINCT 'practices', 'PracticeCode', PracticeCode FROM practices WHERE PracticeCode IS NOT NULL
), sizes AS (SELECT t, k, count(*) AS n FROM ids GROUP BY ALL),
ov AS (
  SELECT a.t AS lt, b.t AS rt, count(*) AS o FROM ids a JOIN ids b ON a.v = b.v AND a.t < b.t GROUP BY ALL
)
SELECT l.t AS left_table, l.k AS left_patient_key, l.n AS left_unique_patients,
       r.t AS right_table, r.k AS right_patient_key, r.n AS right_unique_patients,
       coalesce(ov.o, 0) AS overlap_n,
       100.0 * coalesce(ov.o, 0) / l.n AS left_coverage_pct, 100.0 * coalesce(ov.o, 0) / r.n AS right_coverage_pct,
       coalesce(ov.o, 0) / (l.n + r.n - coalesce(ov.o, 0)) AS jaccard
FROM sizes l JOIN sizes r ON l.t < r.t LEFT JOIN ov ON ov.lt = l.t AND ov.rt = r.t
