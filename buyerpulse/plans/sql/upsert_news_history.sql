SELECT url,
       first(category ORDER BY collected_at, request_seq) AS category,
       first(title ORDER BY collected_at, request_seq) AS title,
       first(published_at ORDER BY collected_at, request_seq) AS published_at,
       first(sentiment_label ORDER BY collected_at, request_seq) AS sentiment_label,
       last(title ORDER BY collected_at, request_seq) AS latest_title,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(DISTINCT run_id) AS run_count
FROM ingest_news
GROUP BY url
