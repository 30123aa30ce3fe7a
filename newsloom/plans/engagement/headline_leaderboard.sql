SELECT row_number() OVER (ORDER BY added DESC, _id)::INTEGER AS rank,
    _id, original_text, source, posts, added AS total
FROM stored_engagement
WHERE score IS NOT NULL
QUALIFY rank <= 100
