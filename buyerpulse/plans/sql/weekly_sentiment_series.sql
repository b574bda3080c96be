SELECT subject AS category, week_start, weekly_sentiment, rolling_avg, prev_rolling_avg, delta, prev_delta
FROM sentiment_weeks
WHERE scope = 'categories'
