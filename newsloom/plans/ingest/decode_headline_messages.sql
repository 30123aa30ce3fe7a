SELECT msg_offset, sent_at, _id, text, source, score
FROM checked_messages
WHERE topic = 'headlines' AND reason IS NULL
