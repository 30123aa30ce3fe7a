-- Every ordered pair of different headlines with a common term. Comparing 100 * dot * dot with
-- 9 * norms tests for a cosine above 0.3 in whole numbers.
WITH terms AS (
    SELECT * FROM usable_headlines JOIN text_terms USING (text)
)
SELECT a.headline_id, b.headline_id AS other_id, a.source, b.source AS other_source,
    a.seen_at, b.seen_at AS other_seen_at, a.text = b.text AS same_text,
    sum(a.tf * b.tf) AS dot, any_value(a.norm * b.norm) AS norms,
    sqrt(dot * dot / norms) AS similarity
FROM terms a
JOIN terms b ON a.term = b.term AND a.headline_id <> b.headline_id
GROUP BY 1, 2, 3, 4, 5, 6, 7
