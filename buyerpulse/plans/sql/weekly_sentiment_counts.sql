SELECT week_end, sentiment_label, count(*) AS review_count
FROM dated_reviews
WHERE week_end IS NOT NULL AND sentiment_label IS NOT NULL
GROUP BY ALL
