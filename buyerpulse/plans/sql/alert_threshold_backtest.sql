SELECT subject AS category, threshold_tenths, weeks_judged,
       count(*) FILTER (alert_type = 'NEGATIVE SPIKE') AS negative_spikes,
       count(*) FILTER (alert_type = 'POSITIVE SPIKE') AS positive_spikes,
       count(*) FILTER (alert_type = 'TREND SHIFT') AS trend_shifts
FROM (
    SELECT *, unnest([2, 3, 4, 5]) AS threshold_tenths
    FROM (SELECT scope, subject, count(delta) AS weeks_judged FROM sentiment_weeks GROUP BY ALL)
)
LEFT JOIN sentiment_alerts USING (scope, subject, threshold_tenths)
WHERE scope = 'categories'
GROUP BY ALL
