WITH terms AS (
    SELECT * FROM stream_new_headlines JOIN text_terms USING (text)
),
partners AS (
    SELECT a._id, a.source, a.text, b.source AS other_source
    FROM terms a
    JOIN terms b ON a.term = b.term AND a.source <> b.source
    WHERE abs(epoch_us(a.first_sent_at) - epoch_us(b.first_sent_at)) <= 24 * 3600e6
    GROUP BY a._id, a.source, a.text, a.norm, b._id, b.source, b.text, b.norm
    HAVING 100 * sum(a.tf * b.tf) * sum(a.tf * b.tf) > 9 * a.norm * b.norm
)
SELECT _id, source, text, count(other_source) AS matches,
    1000 + 1000 * count(DISTINCT other_source) AS score
FROM stream_new_headlines
LEFT JOIN partners USING (_id, source, text)
GROUP BY ALL
