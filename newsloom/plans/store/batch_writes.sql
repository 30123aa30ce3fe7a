-- What each batch writes to the store.
SELECT batch, _id, original_text, text, score, source
FROM corroborate_batches
JOIN last_pieces USING (original_text)
QUALIFY row_number() OVER (PARTITION BY batch, _id ORDER BY position) = 1
