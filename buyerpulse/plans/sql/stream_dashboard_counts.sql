SELECT source, category, sentiment_label, month_end, count(*) AS review_count FROM dated_reviews GROUP BY ALL
