SELECT source, category, review_text, sentiment,
       coalesce(strftime(found_day, '%d-%m-%Y'), trim(review_date, {white_space}), '') AS review_date
FROM (
    SELECT source, category, review_text, sentiment_label AS sentiment, review_date FROM labelled_reviews
    UNION ALL
    SELECT source, category, review_text, rating_label, review_date FROM rated_api_reviews
)
LEFT JOIN date_readings USING (review_date)
