-- up{job=kafka-connect} == 0 held for one minute, per series, at the 30 s evaluations of the scrape span.
WITH s AS (
  SELECT DISTINCT ON (metric, list_sort(map_entries(labels)), ts) *
  FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)
), span AS (
  SELECT epoch_us(max(ts)) AS last_us FROM s
), e AS (
  SELECT list_sort(map_entries(labels)) AS series, any_value(labels) AS labels,
         CAST(ceil(epoch_us(ts) / 30000000.0) AS BIGINT) * 30 AS t, arg_max(value, ts) AS value
  FROM s WHERE metric = 'up' AND labels['job'] = 'kafka-connect'
  GROUP BY series, t
), held AS (
  SELECT a.series, a.labels, a.t FROM e a, span
  WHERE a.value = 0 AND a.t * 1000000 <= span.last_us
    AND EXISTS (SELECT 1 FROM e b WHERE b.series = a.series AND b.t = a.t - 30 AND b.value = 0)
    AND EXISTS (SELECT 1 FROM e c WHERE c.series = a.series AND c.t = a.t - 60 AND c.value = 0)
)
SELECT make_timestamp(t * 1000000) AS ts, labels['job'] AS job, labels['instance'] AS instance,
       labels['cluster'] AS cluster, labels['service'] AS service
FROM held
