SELECT term, count(*) AS df,
    ln((SELECT count(*) + 1 FROM usable_headlines) / (count(*) + 1)) AS idf
FROM headline_term_weights
GROUP BY term
