WITH scores AS (
    SELECT category, week_start, score AS review FROM dated_reviews WHERE category IS NOT NULL AND score IS NOT NULL
    UNION ALL BY NAME
    SELECT category, week_start, list_position(['Negative', 'Neutral', 'Positive'], sentiment_label) - 2 AS article
    FROM upsert_news_history JOIN publication_days USING (published_at)
    UNION ALL BY NAME
    SELECT category, CAST(date_trunc('week', make_timestamp(epoch_us(created_date))) AS DATE) AS week_start,
           sentiment_numeric AS post
    FROM ingest_posts
)
SELECT category, week_start, count(review) AS review_count, count(article) AS news_count, count(post) AS post_count,
       sum(review) / count(review) AS review_sentiment, sum(article) / count(article) AS news_sentiment,
       sum(post) / count(post) AS post_sentiment
FROM scores
WHERE week_start IS NOT NULL
GROUP BY ALL
