-- Every text with the stored headlines that one of its pieces matches with a cosine above 0.25.
WITH shared AS (
    SELECT original_text, headline_key, sum(p.tf * s.tf) AS dot, p.norm * s.norm AS norms
    FROM piece_terms p
    JOIN stored_terms s USING (term)
    GROUP BY original_text, segment, headline_key, norms
)
SELECT original_text AS text, headline_key, max(sqrt(dot * dot / norms)) AS similarity
FROM shared
WHERE 16 * dot * dot > norms
GROUP BY original_text, headline_key
