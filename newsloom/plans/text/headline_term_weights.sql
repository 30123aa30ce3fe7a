SELECT headline_id, term, tf, tf / sqrt(norm) AS weight
FROM usable_headlines
JOIN text_terms USING (text)
