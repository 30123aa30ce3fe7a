SELECT *
FROM scored_sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, result_id DESC) = 1
