SELECT run_id, week_start, subject AS category, alert_type, change
FROM sentiment_alerts
WHERE scope = 'posts' AND threshold_tenths = 3
QUALIFY week_start >= max(week_start) OVER (PARTITION BY run_id) - 7
