SELECT month_end, category, count(*) AS review_count
FROM dated_reviews
WHERE month_end IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
