-- Repeated event identifiers per table, null keys ignored.
WITH ids AS (
  SELECT 'ed_attendances' AS "table", 'AttendanceId' AS left_key, CAST(AttendanceId AS VARCHAR) AS k FROM ed_attendances
  UNION ALL SELECT 'inpatient_episodes', 'EpisodeId', CAST(EpisodeId AS VARCHAR) FROM inpatient_episodes
  UNION ALL SELECT 'msk_referrals', 'ReferralId', CAST(ReferralId AS VARCHAR) FROM msk_referrals
  UNION ALL SELECT 'observations', 'ObservationId', CAST(ObservationId AS VARCHAR) FROM observations
), per AS (
  SELECT "table", left_key, k, count(*) AS n FROM ids WHERE k IS NOT NULL GROUP BY ALL
)
SELECT "table", left_key, 'episode_id_uniqueness' AS relationship,
       count_if(n > 1) AS duplicate_id_values_n,
       coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS rows_with_repeated_id_n,
       coalesce(max(n), 0) AS max_rows_per_id
FROM per GROUP BY "table", left_key
