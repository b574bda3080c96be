SELECT week_start, subject AS category, alert_type, change
FROM sentiment_alerts
WHERE scope = 'articles' AND threshold_tenths = 2
