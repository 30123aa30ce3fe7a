-- The term counts of each cleaned piece, and the piece's squared length.
SELECT original_text, segment, term, count(*) AS tf,
    sum(count(*) * count(*)) OVER (PARTITION BY original_text, segment) AS norm
FROM (SELECT *, unnest(string_split(text, ' ')) AS term FROM cleaned_pieces)
WHERE term <> ''
GROUP BY original_text, segment, term
