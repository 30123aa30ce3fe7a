WITH states AS (
    SELECT * FROM batch_writes
    UNION ALL
    SELECT NULL, * FROM stored_headlines
),
paired AS (
    SELECT *, struct_pack(original_text, text, score, source) AS written,
        lag(struct_pack(original_text, text, score, source))
            OVER (PARTITION BY _id ORDER BY batch NULLS FIRST) AS replaced
    FROM states
)
SELECT batch, _id, if(replaced IS NULL, 'insert', 'update') AS change,
    original_text, text, score, source,
    replaced.original_text AS old_original_text, replaced.score AS old_score
FROM paired
WHERE batch IS NOT NULL AND replaced IS DISTINCT FROM written
