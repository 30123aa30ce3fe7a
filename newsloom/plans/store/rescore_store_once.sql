SELECT _id, original_text, text, compounded AS score, source, posts FROM stored_engagement
