-- Per sink write counter series: samples, resets, increase and time span.
WITH s AS (
  SELECT DISTINCT ON (metric, list_sort(map_entries(labels)), ts) *
  FROM metric_samples
  WHERE metric = 'kafka_connect_connector_task_metrics_sink_record_write_total'
    AND value IS NOT NULL AND NOT isnan(value)
), l AS (
  SELECT *, list_sort(map_entries(labels)) AS series,
         lag(value) OVER (PARTITION BY list_sort(map_entries(labels)) ORDER BY ts) AS prev
  FROM s
)
SELECT labels['instance'] AS instance, labels['connector'] AS connector, labels['task'] AS task,
       labels['status'] AS status, labels['cluster'] AS cluster, labels['service'] AS service,
       count(*) AS samples,
       count(*) FILTER (WHERE value < prev) AS resets,
       coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0.0) AS increase,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM l
GROUP BY series, labels['instance'], labels['connector'], labels['task'], labels['status'], labels['cluster'], labels['service']
