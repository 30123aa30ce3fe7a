WITH wanted AS (
    SELECT name, word, count(*) OVER (PARTITION BY name) AS words
    FROM (SELECT DISTINCT name, lower(term) AS word FROM trend_names JOIN text_terms ON text = spelt)
),
hits AS (
    SELECT name, headline_id
    FROM wanted
    JOIN headline_term_weights ON lower(term) = word
    GROUP BY name, headline_id, words
    HAVING count(DISTINCT word) = words
)
SELECT name, first_listed_at, count(headline_id) AS headlines,
    first(headline_id ORDER BY seen_at, headline_id) AS first_headline_id,
    min(seen_at) AS first_seen_at
FROM trend_names
LEFT JOIN hits USING (name)
LEFT JOIN headline_archive USING (headline_id)
GROUP BY name, first_listed_at
