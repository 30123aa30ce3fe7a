SELECT _id, original_text, text, score, source
FROM (SELECT * FROM batch_writes UNION ALL SELECT NULL, * FROM stored_headlines)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch DESC NULLS LAST) = 1
