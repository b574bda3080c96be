SELECT category, sentiment_label, count(*) AS review_count
FROM labelled_reviews
WHERE category IS NOT NULL AND sentiment_label IS NOT NULL
GROUP BY ALL
