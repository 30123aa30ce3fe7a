WITH latest AS (
    SELECT *
    FROM scored_sightings
    QUALIFY row_number() OVER (PARTITION BY trend, id ORDER BY polled_at DESC, result_id DESC) = 1
)
SELECT trend, row_number() OVER (PARTITION BY trend ORDER BY score DESC, id)::INTEGER AS rank,
    id, score
FROM latest
WHERE score IS NOT NULL
QUALIFY rank <= 4
