-- arrival_to_departure_minutes: availability, true negative count and statistics of valid intervals.
WITH iv AS (
  WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY AttendanceId ORDER BY RecordLoadedAt) AS rn
    FROM (SELECT DISTINCT * FROM ed_attendances)
  ) WHERE rn = 1
  )
  SELECT epoch_us(DepartureDateTime - ArrivalDateTime) / 60000000.0 AS x FROM v
)
SELECT 'ed_attendances' AS "table", 'arrival_to_departure_minutes' AS metric,
       count(x) AS available_n, count_if(x >= 0) AS valid_n,
       count(CASE WHEN x >= 0 THEN x END) AS n,
       count(DISTINCT CASE WHEN x >= 0 THEN x END) AS unique_n,
       avg(CASE WHEN x >= 0 THEN x END) AS mean,
       CASE WHEN count(CASE WHEN x >= 0 THEN x END) = 1 THEN 0.0 ELSE stddev_samp(CASE WHEN x >= 0 THEN x END) END AS sd,
       CASE WHEN count(CASE WHEN x >= 0 THEN x END) = 1 THEN 0.0 ELSE var_samp(CASE WHEN x >= 0 THEN x END) END AS variance,
       CASE WHEN avg(CASE WHEN x >= 0 THEN x END) > 0 THEN CASE WHEN count(CASE WHEN x >= 0 THEN x END) = 1 THEN 0.0 ELSE var_samp(CASE WHEN x >= 0 THEN x END) END / avg(CASE WHEN x >= 0 THEN x END) END AS variance_to_mean,
       CASE WHEN count(CASE WHEN x >= 0 THEN x END) > 2 THEN CASE WHEN min(CASE WHEN x >= 0 THEN x END) = max(CASE WHEN x >= 0 THEN x END) THEN 0.0 ELSE skewness(CASE WHEN x >= 0 THEN x END) END END AS skewness,
       CASE WHEN count(CASE WHEN x >= 0 THEN x END) > 3 THEN CASE WHEN min(CASE WHEN x >= 0 THEN x END) = max(CASE WHEN x >= 0 THEN x END) THEN 0.0 ELSE kurtosis(CASE WHEN x >= 0 THEN x END) END END AS excess_kurtosis,
       min(CASE WHEN x >= 0 THEN x END) AS min,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.01) AS p01,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.05) AS p05,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.1) AS p10,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.25) AS q1,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.5) AS median,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.75) AS q3,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.9) AS p90,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.95) AS p95,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.99) AS p99,
       max(CASE WHEN x >= 0 THEN x END) AS max,
       quantile_cont(CASE WHEN x >= 0 THEN x END, 0.75) - quantile_cont(CASE WHEN x >= 0 THEN x END, 0.25) AS iqr,
       count_if(CASE WHEN x >= 0 THEN x END = 0) AS zero_n,
       count_if(x < 0) AS negative_n,
       count_if(CASE WHEN x >= 0 THEN x END > 0) AS positive_n,
       100.0 * count_if(CASE WHEN x >= 0 THEN x END = 0) / count(CASE WHEN x >= 0 THEN x END) AS zero_pct,
       100.0 * count_if(CASE WHEN x >= 0 THEN x END > 0) / count(CASE WHEN x >= 0 THEN x END) AS positive_pct
FROM iv
