-- Cards are merged with wire, and the result with search. Every repeat is a row of its own.
WITH pieces AS (
    SELECT [msg_offset, segment] AS piece, _id, original_text, segment, source, score,
        (msg_offset - (msg_offset % 500 + 500) % 500) // 500 AS batch
    FROM decode_headline_messages m
    JOIN cleaned_pieces c ON c.original_text = m.text
),
terms AS (
    SELECT * FROM pieces JOIN piece_terms USING (original_text, segment)
),
alike AS (
    SELECT a.piece, b.piece AS other
    FROM terms a
    JOIN terms b USING (batch, term)
    GROUP BY a.piece, b.piece, a.norm, b.norm
    HAVING 100 * sum(a.tf * b.tf) * sum(a.tf * b.tf) > 9 * a.norm * b.norm
),
with_wire AS (
    SELECT l.* REPLACE (l.score + r.score AS score), r._id AS other_id
    FROM pieces l
    JOIN alike ON alike.piece = l.piece
    JOIN pieces r ON r.piece = alike.other
    WHERE l.source = 'cards' AND r.source = 'wire'
),
two_publishers AS (
    SELECT * EXCLUDE (other_id) FROM with_wire
    UNION ALL
    SELECT * FROM pieces ANTI JOIN with_wire USING (batch, _id) WHERE source = 'cards'
    UNION ALL
    SELECT * FROM pieces p ANTI JOIN with_wire m ON m.batch = p.batch AND m.other_id = p._id
    WHERE p.source = 'wire'
),
with_search AS (
    SELECT l.* REPLACE (l.score + r.score AS score), r._id AS other_id
    FROM two_publishers l
    JOIN alike ON alike.piece = l.piece
    JOIN pieces r ON r.piece = alike.other
    WHERE r.source = 'search'
),
three_publishers AS (
    SELECT * EXCLUDE (other_id) FROM with_search
    UNION ALL
    SELECT * FROM two_publishers ANTI JOIN with_search USING (batch, _id)
    UNION ALL
    SELECT * FROM pieces p ANTI JOIN with_search m ON m.batch = p.batch AND m.other_id = p._id
    WHERE p.source = 'search'
)
SELECT batch,
    row_number() OVER (
        PARTITION BY batch ORDER BY score DESC, _id, original_text, source
    )::INTEGER AS position,
    _id, original_text, source, score
FROM three_publishers
QUALIFY position <= 350
