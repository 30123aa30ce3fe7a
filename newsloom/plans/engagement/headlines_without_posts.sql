SELECT _id, original_text, score, source, count(DISTINCT post_id) AS lost_posts
FROM stored_engagement
LEFT JOIN headline_post_pairs ON headline_key = _id
WHERE posts = 0
GROUP BY ALL
