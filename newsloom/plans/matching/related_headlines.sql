SELECT headline_id,
    row_number() OVER (PARTITION BY headline_id ORDER BY similarity DESC, other_id)::INT AS rank,
    other_id AS related_id, similarity
FROM headline_overlaps
WHERE NOT same_text AND 100 * dot * dot > 9 * norms
QUALIFY rank <= 5
