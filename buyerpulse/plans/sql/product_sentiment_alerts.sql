SELECT week_start, subject AS product, alert_type, change, scored AS review_count
FROM sentiment_alerts
WHERE scope = 'products' AND threshold_tenths = 3 AND is_recent
