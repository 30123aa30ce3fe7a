WITH uses AS (
    SELECT DISTINCT id, unnest(regexp_extract_all(text, '#([[:word:]]+)', 1)) AS tag
    FROM latest_sightings
),
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM uses
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
    count(*) / (a.tag_posts + b.tag_posts - count(*)) AS overlap
FROM tagged a
JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts
