SELECT time_bucket(INTERVAL 30 MINUTES, sent_at) AS window_start, source,
    count(*) AS headlines, max(sent_at) AS last_sent_at
FROM decode_headline_messages
GROUP BY ALL
