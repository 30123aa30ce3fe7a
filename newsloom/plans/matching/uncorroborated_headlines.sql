WITH matched AS (
    SELECT * FROM usable_headlines WHERE headline_id IN (SELECT headline_id FROM headline_partners)
)
SELECT headline_id, _id, source, text,
    EXISTS (SELECT 1 FROM matched m WHERE m._id = h._id AND m.source = h.source) AS hidden_by_id
FROM usable_headlines h
ANTI JOIN matched USING (headline_id)
