-- The messages of both topics with their fields, and the reason to reject them if there is one.
WITH raw AS (
    SELECT 'headlines' AS topic, *, try(decode(value)) AS body FROM headline_messages
    UNION ALL
    SELECT 'posts', *, try(decode(value)) FROM post_messages
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM raw
),
fields AS (
    SELECT *, doc ->> '$._id' AS _id, doc ->> '$.text' AS text, doc ->> '$.source' AS source,
        CASE
            WHEN topic = 'headlines' THEN 1000
            WHEN json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.score' AS INTEGER)
        END::BIGINT AS score
    FROM parsed
)
SELECT topic, msg_offset, sent_at, value, _id, text, source, score,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN coalesce(json_type(doc), '') <> 'OBJECT' THEN 'malformed'
        WHEN NOT coalesce(_id <> '' AND text <> '' AND source <> '', false) THEN 'missing_field'
        WHEN score IS NULL THEN 'bad_score'
    END AS reason
FROM fields
