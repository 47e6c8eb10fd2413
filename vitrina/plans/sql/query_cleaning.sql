-- Requests with text trimmed of U+0000..U+0020; empty and null texts dropped.
SELECT query_id, ts, t AS text
FROM (SELECT query_id, ts, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM search_requests)
WHERE t IS NOT NULL AND t <> ''
