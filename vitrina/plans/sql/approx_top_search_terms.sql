-- The twenty most requested lower-cased cleaned terms, exact counts.
SELECT term, count(*) AS requests
FROM (SELECT lower(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term FROM search_requests)
WHERE term IS NOT NULL AND term <> ''
GROUP BY term
ORDER BY requests DESC, term
LIMIT 20
