SELECT headline_id, segment, _id, original_text, c.text, source
FROM headline_archive h
JOIN cleaned_pieces c ON c.original_text = h.text
WHERE _id <> '' AND source <> ''
