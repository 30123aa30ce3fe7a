-- The stored headlines with their assigned posts, and both ways to add those to the score.
WITH totals AS (
    SELECT s.*, count(post_id) AS posts, coalesce(sum(a.score), 0) AS engagement
    FROM stored_headlines s
    LEFT JOIN assign_posts_to_headlines a ON headline_key = _id
    GROUP BY ALL
)
SELECT *,
    if(score IS NULL, NULL, (score + engagement)
        .least(9223372036854775807).greatest(-9223372036854775808))::BIGINT AS added,
    if(score IS NULL, NULL, (score::HUGEINT * greatest(posts, 1) + engagement)
        .least(9223372036854775807).greatest(-9223372036854775808))::BIGINT AS compounded
FROM totals
