SELECT threshold_percent, count(*) FILTER (headline_id < other_id) AS pairs,
    count(DISTINCT headline_id) AS matched,
    (SELECT count(*) FROM usable_headlines) - count(DISTINCT headline_id) AS unmatched
FROM (SELECT unnest([25, 30, 40, 50, 60, 70, 80, 90]) AS threshold_percent)
LEFT JOIN headline_overlaps
    ON source <> other_source AND 10000 * dot * dot > threshold_percent * threshold_percent * norms
GROUP BY threshold_percent
