WITH windows AS (
    SELECT trend, score,
        time_bucket(INTERVAL 15 MINUTES, polled_at) - to_minutes(unnest([0, 15, 30, 45])) AS start
    FROM scored_sightings
)
SELECT start AS window_start, trend, count(*) AS sightings, max(score) AS max_score
FROM windows
GROUP BY ALL
