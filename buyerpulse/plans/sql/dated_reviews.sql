-- The archive with each review's day, its calendar buckets and the score of its label.
SELECT *,
       CAST(date_trunc('week', review_day) AS DATE) AS week_start,
       week_start + 6 AS week_end,
       last_day(review_day) AS month_end,
       CASE sentiment_label WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 WHEN 'Negative' THEN -1 END AS score
FROM labelled_reviews LEFT JOIN date_readings USING (review_date)
