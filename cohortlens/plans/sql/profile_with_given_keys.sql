WITH rows_of AS (
  SELECT 'orders' AS "table", o_custkey::VARCHAR AS entity, o_orderkey::VARCHAR AS event, o_orderdate::TIMESTAMP AS happened FROM orders
  UNION ALL
  SELECT 'events', user_id::VARCHAR, event_id::VARCHAR, ts::TIMESTAMP FROM events
), distinct_events AS (
  SELECT "table", entity, event, min(happened) AS happened FROM rows_of WHERE entity IS NOT NULL AND event IS NOT NULL GROUP BY ALL
), per_entity AS (
  SELECT "table", entity, count(*) AS n FROM distinct_events GROUP BY ALL
), gaps AS (
  SELECT "table", date_diff('microsecond', lag(happened) OVER (PARTITION BY "table", entity ORDER BY happened), happened) / 86400000000.0 AS gap
  FROM distinct_events WHERE happened IS NOT NULL
), given AS (
  FROM (VALUES ('orders', 'o_custkey', 'o_orderkey', 'o_orderdate'), ('events', 'user_id', 'event_id', 'ts')) AS v("table", entity_key, event_key, time_key)
), burden AS (
  SELECT "table", count(*) AS entities_n, sum(n) AS events_n, avg(n) AS mean_events, quantile_cont(n, 0.5) AS median_events, max(n) AS max_events,
         count_if(n > 1) AS n_gt_1, 100.0 * count_if(n > 1) / count(*) AS pct_gt_1
  FROM per_entity GROUP BY "table"
), between_events AS (
  SELECT "table", count(gap) AS gaps_n, quantile_cont(gap, 0.5) AS median_gap_days FROM gaps GROUP BY "table"
)
SELECT given.*, entities_n, events_n, mean_events, median_events, max_events, n_gt_1, pct_gt_1, gaps_n, median_gap_days
FROM given JOIN burden USING ("table") JOIN between_events USING ("table")
