WITH aged AS (
    SELECT *, epoch_us((SELECT max(sent_at) FROM post_messages)) - epoch_us(sent_at) AS age
    FROM assign_posts_to_headlines
),
totals AS (
    SELECT headline_key, count(*) AS posts, sum(score)::BIGINT AS engagement,
        sum(score * pow(0.5, age / (6 * 3600e6))) AS heat
    FROM aged
    GROUP BY headline_key
)
SELECT headline_key, row_number() OVER (ORDER BY heat DESC, headline_key)::INTEGER AS rank,
    original_text, posts, engagement, heat
FROM totals
JOIN stored_headlines ON _id = headline_key
QUALIFY rank <= 100
