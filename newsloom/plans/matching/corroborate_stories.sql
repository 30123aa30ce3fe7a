SELECT headline_id, h.source, count(other_id) AS matches,
    1 + count(DISTINCT other_source) AS publishers, 1000 * publishers AS score,
    first(other_id ORDER BY similarity DESC, other_id) AS best_match_id
FROM usable_headlines h
LEFT JOIN headline_partners USING (headline_id)
GROUP BY headline_id, h.source
