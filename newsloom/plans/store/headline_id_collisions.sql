SELECT _id, count(*) AS messages, count(DISTINCT (source, text)) AS variants,
    count(DISTINCT source) AS sources, arg_max(text, msg_offset) AS last_text
FROM decode_headline_messages
GROUP BY _id
HAVING variants > 1
