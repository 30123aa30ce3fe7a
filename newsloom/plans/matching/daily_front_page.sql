WITH ordered AS (
    SELECT seen_at::DATE AS day, headline_id, text, score, matches,
        row_number() OVER (ORDER BY score DESC, matches DESC, headline_id) AS place
    FROM corroborate_stories
    JOIN headline_archive USING (headline_id)
),
outranked AS (
    SELECT h.headline_id
    FROM ordered h
    JOIN ordered rival ON rival.text = h.text AND rival.day = h.day AND rival.place < h.place
    UNION
    SELECT h.headline_id
    FROM ordered h
    JOIN headline_partners p ON p.headline_id = h.headline_id
    JOIN ordered rival
        ON rival.headline_id = p.other_id AND rival.day = h.day AND rival.place < h.place
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY place)::INTEGER AS rank,
    headline_id, text, score, matches
FROM ordered
ANTI JOIN outranked USING (headline_id)
QUALIFY rank <= 10
