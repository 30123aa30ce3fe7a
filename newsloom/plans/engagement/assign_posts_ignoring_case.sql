WITH posts AS (
    SELECT original_text, segment, lower(term) AS word, sum(tf) AS n,
        sum(sum(tf) * sum(tf)) OVER (PARTITION BY original_text, segment) AS length
    FROM piece_terms
    WHERE lower(term) NOT IN (SELECT word FROM stop_words)
    GROUP BY 1, 2, 3
),
lowered AS (
    SELECT *, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM stored_terms
),
headlines AS (
    SELECT headline_key, word, sum(tf) AS n,
        sum(sum(tf) * sum(tf)) OVER (PARTITION BY headline_key) AS length
    FROM lowered
    ANTI JOIN stop_words USING (word)
    GROUP BY headline_key, word
),
shared AS (
    SELECT original_text AS text, headline_key, sum(p.n * h.n) AS dot, p.length * h.length AS norms
    FROM posts p
    JOIN headlines h USING (word)
    GROUP BY original_text, segment, headline_key, norms
)
SELECT _id AS post_id, headline_key, sqrt(dot * dot / norms) AS similarity, score
FROM decode_post_messages
JOIN shared USING (text)
WHERE 16 * dot * dot > norms
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY dot * dot / norms DESC, headline_key, msg_offset DESC
) = 1
