WITH marked AS (
    SELECT *, coalesce(text <> lag(text) OVER article, true) AS reworded
    FROM decode_headline_messages
    WHERE source = 'search'
    WINDOW article AS (PARTITION BY _id ORDER BY sent_at, msg_offset)
),
numbered AS (
    SELECT *, count_if(reworded) OVER (PARTITION BY _id ORDER BY sent_at, msg_offset) AS run
    FROM marked
)
SELECT _id, run::INTEGER AS version, text, count(*) AS messages, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY _id ORDER BY run) AS valid_to
FROM numbered
GROUP BY _id, run, text
