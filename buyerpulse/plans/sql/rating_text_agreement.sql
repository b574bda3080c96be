SELECT category, rating_label, sentiment_label AS text_label, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category, rating_label) AS label_share
FROM rated_api_reviews
WHERE rating_label <> ''
GROUP BY category, rating_label, sentiment_label
