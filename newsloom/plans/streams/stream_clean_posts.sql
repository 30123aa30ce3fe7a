SELECT msg_offset, segment, _id, original_text, c.text, score, source
FROM decode_post_messages m
JOIN cleaned_pieces c ON c.original_text = m.text
