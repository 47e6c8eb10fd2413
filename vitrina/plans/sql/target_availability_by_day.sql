-- Share of up samples per (job, instance) and day; copies and NaN ignored.
WITH s AS (
  SELECT DISTINCT ON (metric, list_sort(map_entries(labels)), ts) *
  FROM metric_samples
  WHERE metric = 'up' AND value IS NOT NULL AND NOT isnan(value)
)
SELECT labels['job'] AS job, labels['instance'] AS instance, CAST(ts AS DATE) AS day,
       count(*) AS samples, count(*) FILTER (WHERE value = 1) AS up_samples,
       count(*) FILTER (WHERE value = 1) / count(*) AS availability
FROM s
GROUP BY ALL
