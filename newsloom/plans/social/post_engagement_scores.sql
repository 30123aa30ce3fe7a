SELECT id, trend, polled_at, text, score FROM latest_sightings
