WITH placed AS (
    SELECT trend, score, headline_key
    FROM latest_sightings
    LEFT JOIN stored_matches USING (text)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY similarity DESC, headline_key) = 1
),
counted AS (
    SELECT *, count(headline_key) OVER (PARTITION BY trend, headline_key) AS votes FROM placed
)
SELECT trend, count(*) AS posts, count(headline_key) AS matched_posts,
    coalesce(sum(score) FILTER (headline_key IS NULL), 0)::BIGINT AS unmatched_engagement,
    first(headline_key ORDER BY votes DESC, headline_key) AS top_headline_key
FROM counted
GROUP BY trend
