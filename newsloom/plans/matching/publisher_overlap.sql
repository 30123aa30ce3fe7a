WITH sources AS (
    SELECT source, count(*) AS headlines FROM usable_headlines GROUP BY source
),
leads AS (
    SELECT source, other_source, (epoch_us(min(other_seen_at)) - epoch_us(seen_at)) / 1e6 AS lead
    FROM headline_partners
    GROUP BY headline_id, seen_at, source, other_source
)
SELECT a.source, b.source AS other_source, a.headlines, count(lead) AS covered,
    count(lead) / a.headlines AS share, count(*) FILTER (lead > 0) AS ahead,
    median(lead) AS median_lead_seconds
FROM sources a
JOIN sources b ON a.source <> b.source
LEFT JOIN leads l ON l.source = a.source AND l.other_source = b.source
GROUP BY a.source, b.source, a.headlines
