SELECT _id, original_text, text, coalesce(arg_max(h.score, round_start), s.score) AS score, source
FROM stored_headlines s
LEFT JOIN score_feedback_history h ON headline_key = _id
GROUP BY _id, original_text, text, s.score, source
