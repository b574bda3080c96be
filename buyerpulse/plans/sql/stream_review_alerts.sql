SELECT week_start, subject AS category, alert_type, change, is_recent
FROM sentiment_alerts
WHERE scope = 'categories' AND threshold_tenths = 3
