SELECT asin, review_text,
       first(category ORDER BY collected_at, run_id) AS category,
       first(brand ORDER BY collected_at, run_id) AS brand,
       first(review_date ORDER BY collected_at, run_id) AS review_date,
       first(sentiment_label ORDER BY collected_at, run_id) AS sentiment_label,
       last(rating ORDER BY collected_at, run_id) AS latest_rating,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(DISTINCT run_id) AS run_count
FROM ingest_api_reviews
GROUP BY asin, review_text
