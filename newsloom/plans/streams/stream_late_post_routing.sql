SELECT result_id, id,
    floor((epoch_us(polled_at) - epoch_us(created_at)) / 1e6)::BIGINT AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds < 0 THEN 'undated'
        WHEN age_seconds <= 86400 THEN 'fresh'
        ELSE 'stale'
    END AS route
FROM scored_sightings
