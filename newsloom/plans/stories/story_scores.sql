SELECT story_id,
    first(text ORDER BY seen_at, headline_id) AS title,
    first(source ORDER BY seen_at, headline_id) AS first_source,
    min(seen_at) AS first_seen_at, count(DISTINCT headline_id) AS headlines,
    count(DISTINCT source) AS publishers, count(id) AS posts,
    (1000 * count(DISTINCT source) + coalesce(sum(p.score), 0))::BIGINT AS score
FROM story_clusters
JOIN headline_archive USING (headline_id)
LEFT JOIN assign_posts_to_recent_headlines p USING (headline_id)
GROUP BY story_id
