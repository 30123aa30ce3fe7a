-- The items of the wire and search responses.
WITH lists AS (
    SELECT fetch_id, feed,
        CASE WHEN json_valid(body) THEN
            CASE feed
                WHEN 'wire' THEN json_extract(body, '$.articles[*]')
                WHEN 'search' THEN json_extract(body, '$.value[*]')
            END
        END AS items
    FROM api_responses
),
entries AS (
    SELECT fetch_id, feed, generate_subscripts(items, 1) AS position, unnest(items) AS item
    FROM lists
)
SELECT fetch_id, position::INTEGER AS position,
    CASE feed WHEN 'wire' THEN item ->> '$.publishedAt' ELSE item ->> '$.id' END AS _id,
    item ->> '$.title' AS text,
    feed AS source
FROM entries
