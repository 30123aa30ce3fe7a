WITH polls AS (
    SELECT id, polled_at, arg_max(score, result_id) AS score
    FROM scored_sightings
    WHERE score IS NOT NULL
    GROUP BY id, polled_at
)
SELECT id, polled_at, score, score - lag(score) OVER post AS gain,
    gain / ((epoch_us(polled_at) - epoch_us(lag(polled_at) OVER post)) / 60e6) AS gain_per_minute
FROM polls
WINDOW post AS (PARTITION BY id ORDER BY polled_at)
