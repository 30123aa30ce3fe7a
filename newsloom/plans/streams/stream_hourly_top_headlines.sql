WITH assigned AS (
    SELECT *, date_trunc('hour', sent_at) AS hour_start
    FROM message_matches
    QUALIFY row_number() OVER (
        PARTITION BY hour_start, post_id ORDER BY similarity DESC, headline_key, msg_offset DESC
    ) = 1
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY sum(score) DESC, headline_key)::INT AS rank,
    headline_key, count(*) AS posts, sum(score)::BIGINT AS engagement
FROM assigned
GROUP BY hour_start, headline_key
QUALIFY rank <= 10
