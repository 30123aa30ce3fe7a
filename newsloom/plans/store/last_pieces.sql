-- The text that the store keeps for a headline: its last non-empty piece, cleaned.
SELECT original_text, arg_max(text, segment) AS text FROM cleaned_pieces GROUP BY original_text
