-- attendances_per_patient: distribution of per-entity counts.
WITH counts AS (
  WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY AttendanceId ORDER BY RecordLoadedAt) AS rn
    FROM (SELECT DISTINCT * FROM ed_attendances)
  ) WHERE rn = 1
  )
  SELECT PatientHash, CAST(count(DISTINCT AttendanceId) AS DOUBLE) AS c FROM v
  WHERE PatientHash IS NOT NULL GROUP BY PatientHash
)
SELECT 'ed_attendances' AS "table", 'attendances_per_patient' AS metric, 'patient' AS entity_type,
       count(c) AS n,
       count(DISTINCT c) AS unique_n,
       avg(c) AS mean,
       CASE WHEN count(c) = 1 THEN 0.0 ELSE stddev_samp(c) END AS sd,
       CASE WHEN count(c) = 1 THEN 0.0 ELSE var_samp(c) END AS variance,
       CASE WHEN avg(c) > 0 THEN CASE WHEN count(c) = 1 THEN 0.0 ELSE var_samp(c) END / avg(c) END AS variance_to_mean,
       CASE WHEN count(c) > 2 THEN CASE WHEN min(c) = max(c) THEN 0.0 ELSE skewness(c) END END AS skewness,
       CASE WHEN count(c) > 3 THEN CASE WHEN min(c) = max(c) THEN 0.0 ELSE kurtosis(c) END END AS excess_kurtosis,
       min(c) AS min,
       quantile_cont(c, 0.01) AS p01,
       quantile_cont(c, 0.05) AS p05,
       quantile_cont(c, 0.1) AS p10,
       quantile_cont(c, 0.25) AS q1,
       quantile_cont(c, 0.5) AS median,
       quantile_cont(c, 0.75) AS q3,
       quantile_cont(c, 0.9) AS p90,
       quantile_cont(c, 0.95) AS p95,
       quantile_cont(c, 0.99) AS p99,
       max(c) AS max,
       quantile_cont(c, 0.75) - quantile_cont(c, 0.25) AS iqr,
       count_if(c = 0) AS zero_n,
       count_if(c < 0) AS negative_n,
       count_if(c > 0) AS positive_n,
       100.0 * count_if(c = 0) / count(c) AS zero_pct,
       100.0 * count_if(c < 0) / count(c) AS negative_pct,
       100.0 * count_if(c > 0) / count(c) AS positive_pct,
       count_if(c > 1) AS n_gt_1,
       100.0 * count_if(c > 1) / count(c) AS pct_gt_1
FROM counts
