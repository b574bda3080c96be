SELECT run_id, week_start, subject AS category, alert_type, change
FROM sentiment_alerts
WHERE scope = 'api_reviews' AND threshold_tenths = 2
