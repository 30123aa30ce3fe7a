WITH changes AS (
    SELECT _id, original_text, p.text, score, source
    FROM decode_headline_messages m
    JOIN last_pieces p ON p.original_text = m.text
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY msg_offset DESC) = 1
)
SELECT *, if(_id IN (SELECT _id FROM stored_headlines), 'replaced', 'inserted') AS action
FROM changes
UNION ALL
SELECT *, 'kept' FROM stored_headlines ANTI JOIN changes USING (_id)
