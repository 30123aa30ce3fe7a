WITH RECURSIVE older AS (
    SELECT headline_id FROM usable_headlines QUALIFY seen_at::DATE < max(seen_at::DATE) OVER ()
),
reached(headline_id, origin) AS (
    SELECT headline_id, headline_id FROM older
    UNION
    SELECT other_id, origin FROM reached JOIN headline_partners USING (headline_id)
    WHERE origin < other_id AND other_id IN (SELECT headline_id FROM older)
),
saved AS (
    SELECT headline_id, min(origin) AS old_story FROM reached GROUP BY headline_id
)
SELECT story_id, count(*) - count(old_story) AS new_headlines, count(old_story) AS old_headlines,
    count(DISTINCT old_story) AS old_stories,
    CASE old_stories WHEN 0 THEN 'new' WHEN 1 THEN 'grown' ELSE 'merged' END AS change
FROM story_clusters
LEFT JOIN saved USING (headline_id)
GROUP BY story_id
HAVING new_headlines > 0
