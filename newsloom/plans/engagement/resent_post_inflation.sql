SELECT headline_key, once.posts, once.engagement::BIGINT AS engagement,
    sum(step.posts)::BIGINT AS counted_posts, sum(step.engagement)::BIGINT AS counted_engagement
FROM score_feedback_history step
JOIN stored_engagement once ON _id = headline_key
GROUP BY headline_key, once.posts, once.engagement
