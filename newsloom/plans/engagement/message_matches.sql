SELECT _id AS post_id, headline_key, similarity, msg_offset, sent_at, score
FROM decode_post_messages
JOIN stored_matches USING (text)
