WITH RECURSIVE reached(headline_id, origin) AS (
    SELECT headline_id, headline_id FROM usable_headlines
    UNION
    SELECT other_id, origin FROM reached JOIN headline_partners USING (headline_id)
    WHERE origin < other_id
)
SELECT headline_id, min(origin) AS story_id, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM reached
GROUP BY headline_id
