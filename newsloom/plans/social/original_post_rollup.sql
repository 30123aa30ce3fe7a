SELECT coalesce(retweeted_id, id) AS original_id, count(*) AS posts, count(retweeted_id) AS reposts,
    count(DISTINCT user_id) AS users, sum(score)::BIGINT AS summed_score, max(score) AS max_score
FROM latest_sightings
GROUP BY original_id
