SELECT lower(trim(brand, {white_space})) AS brand, last_day(found_day) AS month_end, count(*) AS review_count,
       count(DISTINCT asin) AS product_count, count(*) FILTER (sentiment_label = 'Negative') AS negative_count,
       (count(*) FILTER (sentiment_label = 'Positive') - negative_count) / review_count AS mean_sentiment
FROM upsert_api_review_history JOIN date_readings USING (review_date)
WHERE trim(brand, {white_space}) <> '' AND found_day IS NOT NULL
GROUP BY 1, 2
