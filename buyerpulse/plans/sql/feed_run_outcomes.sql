-- The outbox without the wording of its messages.
WITH runs AS (
    SELECT DISTINCT feed, run_id FROM checked_responses WHERE feed <> 'review'
),
kept AS (
    SELECT 'news' AS feed, run_id FROM ingest_news
    UNION ALL SELECT 'post', run_id FROM ingest_posts
    UNION ALL SELECT 'product', run_id FROM ingest_api_reviews
),
raised AS (
    SELECT 'news' AS feed, run_id FROM news_alerts
    UNION ALL SELECT 'post', run_id FROM post_alerts
    UNION ALL SELECT 'product', run_id FROM api_review_alerts
)
SELECT feed, run_id,
       CASE
           WHEN kept_rows IS NULL THEN if(feed = 'product', 'no_data', 'failed')
           WHEN feed = 'news' AND offended THEN 'failed'
           WHEN alerts > 0 THEN 'alerts' ELSE 'all_clear'
       END AS outcome,
       coalesce(kept_rows, 0) AS row_count, coalesce(alerts, 0) AS alert_count,
       CASE
           WHEN feed = 'news' THEN 'News Data Alert'
           WHEN feed = 'product' THEN 'RapidAPI Review Alert'
           WHEN outcome = 'failed' THEN 'Reddit Data Extraction Failed'
           WHEN outcome = 'alerts' THEN 'Reddit Sentiment Spike Detected' ELSE 'Reddit Data Extracted'
       END AS subject
FROM runs
LEFT JOIN (SELECT feed, run_id, count(*) AS kept_rows FROM kept GROUP BY ALL) USING (feed, run_id)
LEFT JOIN (SELECT feed, run_id, count(*) AS alerts FROM raised GROUP BY ALL) USING (feed, run_id)
LEFT JOIN (SELECT run_id, true AS offended FROM failed_news_runs) USING (run_id)
