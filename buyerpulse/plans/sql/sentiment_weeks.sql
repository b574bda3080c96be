-- Every weekly series that is judged. `scope` names the rows behind it, and `subject` a category or product.
WITH observations AS (
    SELECT 'categories' AS scope, 0 AS run_id, category AS subject, week_start, sentiment_label FROM dated_reviews
    UNION ALL
    SELECT 'products', 0, product, week_start, sentiment_label
    FROM dated_reviews WHERE trim(product, {white_space}) <> ''
    UNION ALL
    SELECT 'news', run_id, category, week_start, sentiment_label
    FROM ingest_news JOIN publication_days USING (published_at)
    UNION ALL
    SELECT 'articles', 0, category, week_start, sentiment_label
    FROM upsert_news_history JOIN publication_days USING (published_at)
    UNION ALL
    SELECT 'api_reviews', run_id, category, CAST(date_trunc('week', review_day) AS DATE), sentiment_label
    FROM ingest_api_reviews JOIN date_readings USING (review_date)
    UNION ALL
    SELECT 'posts', run_id, category, CAST(date_trunc('week', make_timestamp(epoch_us(created_date))) AS DATE),
           ['Negative', 'Neutral', 'Positive'][sentiment_numeric + 2]
    FROM ingest_posts
),
weeks AS (
    SELECT scope, run_id, subject, week_start, count(score) AS scored, sum(score) / count(score) AS weekly_sentiment
    FROM (SELECT *, list_position(['Negative', 'Neutral', 'Positive'], sentiment_label) - 2 AS score FROM observations)
    WHERE subject IS NOT NULL AND week_start IS NOT NULL AND sentiment_label IS NOT NULL
    GROUP BY ALL
),
rolled AS (
    SELECT *, lag(weekly_sentiment) OVER series AS previous,
           coalesce((weekly_sentiment + previous) / 2, weekly_sentiment, previous) AS rolling_avg
    FROM weeks WINDOW series AS (PARTITION BY scope, run_id, subject ORDER BY week_start)
),
changes AS (
    SELECT *, lag(rolling_avg) OVER series AS prev_rolling_avg, rolling_avg - prev_rolling_avg AS delta
    FROM rolled WINDOW series AS (PARTITION BY scope, run_id, subject ORDER BY week_start)
)
SELECT *, lag(delta) OVER (PARTITION BY scope, run_id, subject ORDER BY week_start) AS prev_delta,
       week_start >= max(week_start) OVER (PARTITION BY scope) - 7 AS is_recent
FROM changes
