-- One row per (topic, partition, offset); redelivered copies are identical.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records
