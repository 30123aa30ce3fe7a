SELECT msg_offset, sent_at, _id, text, source, score
FROM checked_messages
WHERE topic = 'posts' AND reason IS NULL
