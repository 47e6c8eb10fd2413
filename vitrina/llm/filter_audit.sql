WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), failing AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
    ) AS failing
    FROM texts
), marked AS (
    SELECT part, failing, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM failing LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders
), seen AS (
    SELECT marked.*, filter_order, step, filter_order[step] AS filter,
        contains(failing, filter_order[step]) AS fails,
        translate(failing, filter_order[:step - 1], '') <> failing AS went_before
    FROM marked, steps
), audit AS (
    SELECT part, filter_order, step, filter,
        count(*) FILTER (NOT fails AND NOT went_before) AS kept,
        count(*) FILTER (fails AND NOT went_before) AS removed,
        count(*) FILTER (fails AND went_before) AS redundant,
        count(*) FILTER (failing = filter) AS unique_fails,
        count(*) FILTER (fails AND NOT went_before AND good) AS good_lost,
        count(*) FILTER (fails AND NOT went_before AND toxic) AS toxic_lost
    FROM seen
    GROUP BY part, filter_order, step, filter
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM audit
