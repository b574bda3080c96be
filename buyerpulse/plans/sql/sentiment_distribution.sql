SELECT corpus, sentiment_label, count(*) AS row_count
FROM (
    SELECT 'reviews' AS corpus, sentiment_label FROM labelled_reviews
    UNION ALL
    SELECT 'news', sentiment_label FROM ingest_news
)
WHERE sentiment_label IS NOT NULL
GROUP BY ALL
