WITH headlines AS (
    SELECT * FROM stream_new_headlines JOIN text_terms USING (text)
),
posts AS (
    SELECT * FROM decode_post_messages JOIN text_terms USING (text)
),
matched AS (
    SELECT h._id, h.source, h.text, p._id AS post_id, sent_at
    FROM headlines h
    JOIN posts p ON h.term = p.term
    WHERE abs(epoch_us(sent_at) - epoch_us(first_sent_at)) <= 12 * 3600e6
    GROUP BY h._id, h.source, h.text, h.norm, msg_offset, p._id, sent_at, p.norm
    HAVING 16 * sum(h.tf * p.tf) * sum(h.tf * p.tf) > h.norm * p.norm
)
SELECT _id, source, text, first_sent_at,
    count(DISTINCT post_id) FILTER (sent_at < first_sent_at) AS posts_before,
    count(DISTINCT post_id) FILTER (sent_at >= first_sent_at) AS posts_after
FROM stream_new_headlines
LEFT JOIN matched USING (_id, source, text)
GROUP BY ALL
