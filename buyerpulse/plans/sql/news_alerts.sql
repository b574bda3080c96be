SELECT run_id, week_start, subject AS category, alert_type, change
FROM sentiment_alerts
WHERE scope = 'news' AND threshold_tenths = 2 AND run_id NOT IN (SELECT run_id FROM failed_news_runs)
