SELECT *
FROM headline_archive
WHERE headline_id IN (SELECT headline_id FROM clean_headline_text)
