-- The keys that spell a time. A spelling is exact if formatting the time gives it back.
WITH keys AS (
    SELECT _id, source FROM headline_archive
    UNION
    SELECT _id, source FROM stored_headlines
),
readings AS (
    SELECT *,
        try_strptime(_id, '%I:%M %p-%d %b %Y') AS as_card,
        try_strptime(_id, '%Y-%m-%dT%H:%M:%SZ') AS as_wire
    FROM keys
)
SELECT _id, source, as_card AS published_at
FROM readings
WHERE source = 'cards' AND year(as_card) > 0
    AND _id = lower(strftime(as_card, '%I:%M %p')) || strftime(as_card, '-%d %b %Y')
UNION ALL
SELECT _id, source, as_wire
FROM readings
WHERE source = 'wire' AND year(as_wire) > 0 AND _id = strftime(as_wire, '%Y-%m-%dT%H:%M:%SZ')
