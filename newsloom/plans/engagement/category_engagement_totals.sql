SELECT CASE grouping(source, category) WHEN 0 THEN 'category' WHEN 1 THEN 'source' ELSE 'all' END
        AS level,
    source, category, count(*) AS posts, count(DISTINCT headline_id) AS headlines,
    coalesce(sum(score), 0)::BIGINT AS engagement
FROM assign_posts_to_recent_headlines
JOIN headline_archive USING (headline_id)
GROUP BY ROLLUP (source, category)
