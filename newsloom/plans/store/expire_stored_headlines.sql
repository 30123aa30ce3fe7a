SELECT _id, published_at,
    coalesce(published_at < max(published_at) OVER () - INTERVAL 720 HOURS, false) AS expired
FROM stored_headlines
LEFT JOIN key_times USING (_id, source)
