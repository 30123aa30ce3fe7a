WITH arrivals AS (
    SELECT (msg_offset - (msg_offset % 500 + 500) % 500) // 500 AS batch,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) AS messages, count(*) - count(reason) AS valid
    FROM checked_messages
    WHERE topic = 'headlines'
    GROUP BY batch
),
writes AS (
    SELECT batch, _id,
        batch = min(batch) OVER (PARTITION BY _id)
            AND _id NOT IN (SELECT _id FROM stored_headlines) AS is_new
    FROM batch_writes
)
SELECT arrivals.*, count(_id) AS written, count(*) FILTER (is_new) AS inserted
FROM arrivals
LEFT JOIN writes USING (batch)
GROUP BY ALL
