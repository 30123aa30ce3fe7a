-- The ten best BM25 matches (k1 = 1.2, b = 0.75) of every hundredth document, without any pruning.
-- Each term's score is rounded up to a multiple of 2^-24, so that sums are exact and ties stay ties.
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+')) AS word FROM documents
),
postings AS (
    SELECT doc_id, regexp_replace(word, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS term, count(*)::DOUBLE AS uses
    FROM words
    WHERE term != ''
    GROUP BY ALL
),
corpus AS (
    SELECT count(*)::DOUBLE AS n_docs, (SELECT sum(uses) FROM postings) / count(*) AS mean_length FROM documents
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders, sum(uses) OVER (PARTITION BY doc_id) AS n_words
    FROM postings, corpus
),
weighted AS (
    SELECT doc_id, term, ln(1 + (n_docs - holders + 0.5) / (holders + 0.5)) AS idf,
        uses * 2.2 / (uses + 1.2 * (0.25 + 0.75 * n_words / mean_length)) AS saturation
    FROM counted
),
scores AS (
    SELECT asked.doc_id AS query_id, weighted.doc_id, sum(ceil(idf * saturation * 2 ** 24)) / 2 ** 24 AS score
    FROM postings asked JOIN weighted USING (term)
    WHERE asked.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
