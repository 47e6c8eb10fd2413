-- Per feed partition: distinct records, records behind an earlier maximum, and the largest lag in seconds.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp" FROM feed_records
), m AS (
  SELECT "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM r
)
SELECT "partition", count(*) AS records,
       count(*) FILTER (WHERE prev > "timestamp") AS late,
       coalesce(max(CASE WHEN prev > "timestamp" THEN (epoch_us(prev) - epoch_us("timestamp")) / 1e6 END), 0.0) AS max_lateness_s
FROM m
GROUP BY "partition"
