WITH posts AS (
    SELECT * FROM latest_sightings JOIN text_terms USING (text)
),
headlines AS (
    SELECT * FROM usable_headlines JOIN text_terms USING (text)
),
shared AS (
    SELECT id, headline_id, score, epoch_us(polled_at) - epoch_us(seen_at) AS delay,
        p.norm * h.norm AS norms, sum(p.tf * h.tf) AS dot
    FROM posts p
    JOIN headlines h USING (term)
    WHERE seen_at BETWEEN polled_at - INTERVAL 24 HOURS AND polled_at
    GROUP BY ALL
)
SELECT id, headline_id, sqrt(dot * dot / norms) AS similarity,
    delay // 1000000 AS delay_seconds, score
FROM shared
WHERE 16 * dot * dot > norms
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dot * dot / norms DESC, delay, headline_id) = 1
