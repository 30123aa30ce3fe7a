-- The fields of the published post messages.
SELECT result_id, id::VARCHAR AS _id, 'social' AS source, text, score
FROM scored_sightings
WHERE lang = 'en' AND trend IN (SELECT name FROM flatten_trend_lists)
QUALIFY row_number() OVER (PARTITION BY search_id, trend ORDER BY result_id) <= 4
