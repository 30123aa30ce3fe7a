SELECT msg_offset, headline_key, post_id, similarity FROM message_matches
