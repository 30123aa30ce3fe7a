SELECT *
FROM message_matches
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY similarity DESC, headline_key, msg_offset DESC
) = 1
