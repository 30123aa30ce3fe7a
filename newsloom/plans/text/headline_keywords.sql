SELECT headline_id,
    row_number() OVER (PARTITION BY headline_id ORDER BY tf * idf DESC, term)::INTEGER AS rank,
    term, tf * idf AS tfidf
FROM headline_term_weights
JOIN fit_idf_weights USING (term)
QUALIFY rank <= 3
