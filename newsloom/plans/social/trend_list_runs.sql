WITH entries AS (
    SELECT place_id, name, fetched_at, min(position) AS position,
        dense_rank() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM flatten_trend_lists
    GROUP BY place_id, name, fetched_at, fetch_id
),
islands AS (
    SELECT *, age - row_number() OVER (PARTITION BY place_id, name ORDER BY age) AS island
    FROM entries
)
SELECT place_id, name,
    row_number() OVER (PARTITION BY place_id, name ORDER BY island DESC)::INTEGER AS run,
    min(fetched_at) AS first_listed_at, max(fetched_at) AS last_listed_at, count(*) AS lists,
    min(position) AS best_position, min(age) = 1 AS still_listed
FROM islands
GROUP BY place_id, name, island
