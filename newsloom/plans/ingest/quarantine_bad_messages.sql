SELECT topic, msg_offset, sent_at, reason, value
FROM checked_messages
WHERE reason IS NOT NULL
