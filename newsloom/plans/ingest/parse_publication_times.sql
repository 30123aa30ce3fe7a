SELECT headline_id, source, published_at,
    date_diff('second', published_at, date_trunc('second', seen_at)) AS delay_seconds
FROM headline_archive
LEFT JOIN key_times USING (_id, source)
