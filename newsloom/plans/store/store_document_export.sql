SELECT *, (original_text || text || score || source) IS NOT NULL AS complete FROM stored_headlines
