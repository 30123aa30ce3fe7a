-- Each search result once, with the text and score that it shows for its post.
SELECT DISTINCT result_id, search_id, trend, polled_at, id, user_id, created_at, lang, retweeted_id,
    lower(if(retweeted_status IS NULL, full_text, retweeted_status.full_text)) AS text,
    2 * retweet_count::BIGINT
        + if(retweeted_status IS NULL, favorite_count, retweeted_status.favorite_count) AS score
FROM post_results
