-- The matching pairs, in both directions.
SELECT *
FROM headline_overlaps
WHERE source <> other_source AND 100 * dot * dot > 9 * norms
