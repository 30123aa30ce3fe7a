WITH daily AS (
    SELECT seen_at::DATE AS day, lower(w.term) AS term, count(DISTINCT headline_id) AS headlines
    FROM headline_term_weights w
    JOIN headline_archive USING (headline_id)
    WHERE lower(w.term) NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
growing AS (
    SELECT today.*, coalesce(eve.headlines, 0) AS previous,
        (today.headlines + 1) / (previous + 1) AS growth
    FROM daily today
    LEFT JOIN daily eve ON eve.term = today.term AND eve.day = today.day - 1
)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY growth DESC, headlines DESC, term)::INT AS rank,
    term, headlines, previous, growth
FROM growing
QUALIFY rank <= 20
