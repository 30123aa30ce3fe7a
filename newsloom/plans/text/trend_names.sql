-- The listed trends, with their names spelt as separate words.
SELECT name, regexp_replace(name, '([a-z])([A-Z])', '\1 \2', 'g') AS spelt,
    min(fetched_at) AS first_listed_at
FROM flatten_trend_lists
GROUP BY name
