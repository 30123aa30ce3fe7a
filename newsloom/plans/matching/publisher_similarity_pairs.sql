SELECT headline_id AS id_a, other_id AS id_b, source AS source_a, other_source AS source_b,
    similarity
FROM headline_partners
WHERE headline_id < other_id
