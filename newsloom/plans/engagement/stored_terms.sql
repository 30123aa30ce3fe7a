-- The term counts of the stored texts, as they are, and their squared length.
SELECT _id AS headline_key, term, count(*) AS tf,
    sum(count(*) * count(*)) OVER (PARTITION BY _id) AS norm
FROM (SELECT _id, unnest(string_split(text, ' ')) AS term FROM stored_headlines)
WHERE term <> ''
GROUP BY _id, term
