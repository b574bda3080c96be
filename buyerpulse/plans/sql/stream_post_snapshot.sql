SELECT * FROM ingest_posts
WHERE run_id = (SELECT run_id FROM ingest_posts ORDER BY collected_at DESC, run_id DESC LIMIT 1)
