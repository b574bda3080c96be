SELECT week_start, category, alert_type, change FROM stream_review_alerts WHERE is_recent
