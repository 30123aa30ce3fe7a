WITH RECURSIVE links AS (
    SELECT headline_id, other_id,
        similarity / sum(similarity) OVER (PARTITION BY headline_id) AS share
    FROM headline_partners
),
iterations(iteration, headline_id, partners, centrality) AS (
    SELECT 0, headline_id, count(*), 1::DOUBLE FROM links GROUP BY headline_id
    UNION ALL
    SELECT iteration + 1, other_id, count(*), 0.15 + 0.85 * sum(centrality * share)
    FROM iterations
    JOIN links USING (headline_id)
    WHERE iteration < 20
    GROUP BY iteration, other_id
)
SELECT headline_id, partners, centrality FROM iterations WHERE iteration = 20
