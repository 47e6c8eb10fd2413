-- A FAILED task status above 0 held for two minutes, per series, at the 30 s evaluations of the scrape span.
WITH s AS (
  SELECT DISTINCT ON (metric, list_sort(map_entries(labels)), ts) *
  FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)
), span AS (
  SELECT epoch_us(max(ts)) AS last_us FROM s
), e AS (
  SELECT list_sort(map_entries(labels)) AS series, any_value(labels) AS labels,
         CAST(ceil(epoch_us(ts) / 30000000.0) AS BIGINT) * 30 AS t, arg_max(value, ts) AS value
  FROM s WHERE metric = 'kafka_connect_connector_task_status' AND labels['status'] = 'FAILED'
  GROUP BY series, t
), held AS (
  SELECT a.series, a.labels, a.t FROM e a, span
  WHERE a.value > 0 AND a.t * 1000000 <= span.last_us
    AND (SELECT count(*) FROM e b WHERE b.series = a.series AND b.t BETWEEN a.t - 120 AND a.t - 30 AND b.value > 0) = 4
)
SELECT make_timestamp(t * 1000000) AS ts, labels['instance'] AS instance, labels['connector'] AS connector,
       labels['task'] AS task, labels['cluster'] AS cluster, labels['service'] AS service
FROM held
