SELECT _id, source, text, min(sent_at) AS first_sent_at FROM decode_headline_messages GROUP BY ALL
