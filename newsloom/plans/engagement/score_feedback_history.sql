WITH RECURSIVE assigned AS (
    SELECT *, time_bucket(INTERVAL 2 SECONDS, sent_at) AS round_start
    FROM message_matches
    QUALIFY row_number() OVER (
        PARTITION BY round_start, post_id ORDER BY similarity DESC, headline_key, msg_offset DESC
    ) = 1
),
steps AS (
    SELECT headline_key, round_start, count(*) AS posts, sum(score)::BIGINT AS engagement,
        row_number() OVER (PARTITION BY headline_key ORDER BY round_start) AS step
    FROM assigned
    GROUP BY headline_key, round_start
),
replay(headline_key, step, exact, score) AS (
    SELECT _id, 0::BIGINT, score::HUGEINT, score FROM stored_headlines WHERE score IS NOT NULL
    UNION ALL
    SELECT s.headline_key, s.step, score::HUGEINT * posts + engagement,
        (score::HUGEINT * posts + engagement)
            .least(9223372036854775807).greatest(-9223372036854775808)::BIGINT
    FROM replay r
    JOIN steps s ON s.headline_key = r.headline_key AND s.step = r.step + 1
)
SELECT headline_key, round_start, posts, engagement, score,
    coalesce(exact <> score, false) AS clamped
FROM steps
LEFT JOIN replay USING (headline_key, step)
