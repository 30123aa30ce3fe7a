-- The term counts of all pieces of a text together, and their squared length.
SELECT original_text AS text, term, sum(p.tf)::BIGINT AS tf,
    sum(sum(p.tf) * sum(p.tf)) OVER (PARTITION BY original_text) AS norm
FROM piece_terms p
GROUP BY original_text, term
