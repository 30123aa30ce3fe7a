-- The non-empty pieces of every text that occurs anywhere, cleaned.
WITH texts AS (
    SELECT text FROM headline_archive
    UNION SELECT text FROM checked_messages
    UNION SELECT text FROM scored_sightings
    UNION SELECT spelt FROM trend_names
),
pieces AS (
    SELECT text AS original_text,
        generate_subscripts(string_split(text, 't_end'), 1)::INTEGER AS segment,
        unnest(string_split(text, 't_end')) AS piece
    FROM texts
),
stripped AS (
    SELECT original_text, segment,
        piece
            .regexp_replace('http[^[:space:]]+', '', 'g')
            .regexp_replace('@[[:word:]]+', '', 'g')
            .replace('#', '')
            .replace('RT', '')
            .translate('.!?-', '    ')
            .regexp_replace('[^[:alnum:] '']', '', 'g') AS bare,
        (SELECT coalesce(list(word ORDER BY pos), []) FROM stop_words) AS stop_list
    FROM pieces
    WHERE piece <> ''
)
SELECT original_text, segment,
    list_reduce([bare] || stop_list, lambda rest, word: replace(rest, ' ' || word || ' ', ' '))
        .regexp_replace(' +', ' ', 'g') AS text
FROM stripped
