WITH received AS (
    SELECT _id, source, text, count(*) AS messages FROM decode_headline_messages GROUP BY ALL
),
written AS (
    SELECT _id, source, original_text AS text, count(*) AS batches FROM batch_writes GROUP BY 1, 2, 3
),
kept AS (
    SELECT _id, source, original_text AS text, true AS is_kept FROM headline_stream_to_store
)
SELECT _id, source, text, messages, coalesce(written.batches, 0) AS batches,
    CASE WHEN written.batches IS NULL THEN 'unwritten' WHEN is_kept THEN 'stored' ELSE 'overwritten' END
        AS fate
FROM received
LEFT JOIN written USING (_id, source, text)
LEFT JOIN kept USING (_id, source, text)
