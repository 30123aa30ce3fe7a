SELECT source, sent_at AS silent_from,
    lead(sent_at) OVER (PARTITION BY source ORDER BY sent_at) AS silent_until
FROM (SELECT DISTINCT source, sent_at FROM decode_headline_messages)
WHERE source IN ('cards', 'wire', 'search')
QUALIFY coalesce(silent_until, max(sent_at) OVER ()) > sent_at + INTERVAL 60 MINUTES
