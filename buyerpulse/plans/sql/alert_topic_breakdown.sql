SELECT week_start, category, topic_label, alert_type, count(*) AS review_count,
       count(*) FILTER (score = -1) AS negative_count,
       sum(score) / sum(count(*)) OVER (PARTITION BY week_start, category) AS contribution
FROM review_alerts JOIN dated_reviews USING (week_start, category)
WHERE alert_type <> 'TREND SHIFT' AND score IS NOT NULL
GROUP BY week_start, category, topic_label, alert_type
