WITH marked AS (
    SELECT *, polled_at > lag(polled_at) OVER in_time + INTERVAL 30 MINUTES AS opens
    FROM scored_sightings
    WINDOW in_time AS (PARTITION BY trend ORDER BY polled_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY trend ORDER BY polled_at) AS burst
    FROM marked
)
SELECT trend, min(polled_at) AS started_at, max(polled_at) AS ended_at,
    count(*) AS sightings, count(DISTINCT id) AS posts
FROM numbered
GROUP BY trend, burst
