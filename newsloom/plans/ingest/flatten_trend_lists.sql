-- The named entries of all blocks of each trend response.
WITH lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*].trends[*]') END AS items
    FROM trend_responses
),
entries AS (
    SELECT *, generate_subscripts(items, 1) AS position, unnest(items) AS item
    FROM lists
)
SELECT fetch_id, position::INTEGER AS position, place_id, fetched_at, item ->> '$.name' AS name,
    CASE WHEN json_type(item, '$.volume') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> '$.volume' AS BIGINT)
    END AS volume
FROM entries
WHERE (item ->> '$.name') <> ''
