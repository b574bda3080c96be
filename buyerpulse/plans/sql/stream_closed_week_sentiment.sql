SELECT category, week_start, count(*) AS review_count, sum(score) / count(score) AS weekly_sentiment
FROM (
    SELECT *, epoch_us(CAST(week_start + 15 AS TIMESTAMP)) AS closes, max(epoch_us(loaded_at)) OVER () AS clock
    FROM dated_reviews
    WHERE category IS NOT NULL AND sentiment_label IS NOT NULL AND week_start IS NOT NULL
)
WHERE epoch_us(loaded_at) < closes AND closes <= clock
GROUP BY ALL
