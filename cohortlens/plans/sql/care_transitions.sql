WITH events AS (
  SELECT 'ed_attendances' AS from_table, 0 AS rank, PatientHash AS patient, AttendanceId AS event, min(ArrivalDateTime::TIMESTAMP) AS happened
  FROM ed_attendances GROUP BY ALL
  UNION ALL
  SELECT 'inpatient_episodes', 1, PatientHash, SpellID, min(AdmissionDate::TIMESTAMP) FROM inpatient_episodes GROUP BY ALL
  UNION ALL
  SELECT 'msk_referrals', 2, PatientHash, ReferralId, min(FirstMSKDate::TIMESTAMP) FROM msk_referrals GROUP BY ALL
), steps AS (
  SELECT from_table, patient, happened, lead(from_table) OVER history AS next_table, lead(happened) OVER history AS next_happened
  FROM events WHERE patient IS NOT NULL AND event IS NOT NULL AND happened IS NOT NULL
  WINDOW history AS (PARTITION BY patient ORDER BY happened, rank)
), gaps AS (
  SELECT from_table, coalesce(next_table, '<NONE>') AS to_table, patient, date_diff('microsecond', happened, next_happened) / 86400000000.0 AS gap FROM steps
)
SELECT from_table, to_table, count(*) AS transitions_n, count(DISTINCT patient) AS patients_n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_table) AS pct_from,
       avg(gap) AS mean_gap_days, quantile_cont(gap, 0.5) AS median_gap_days, quantile_cont(gap, 0.9) AS p90_gap_days
FROM gaps GROUP BY from_table, to_table
