WITH RECURSIVE parents AS (
    SELECT headline_id, first(other_id ORDER BY similarity DESC, other_seen_at, other_id) AS parent
    FROM headline_partners
    WHERE (other_seen_at, other_id) < (seen_at, headline_id)
    GROUP BY headline_id
),
descent(headline_id, parent_id, root_id, depth) AS (
    SELECT headline_id, NULL::BIGINT, headline_id, 0
    FROM usable_headlines
    ANTI JOIN parents USING (headline_id)
    UNION ALL
    SELECT p.headline_id, p.parent, root_id, depth + 1
    FROM descent d
    JOIN parents p ON p.parent = d.headline_id
)
SELECT * FROM descent
